SELECT * FROM ${loaded_lines}
