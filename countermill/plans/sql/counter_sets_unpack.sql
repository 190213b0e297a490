SELECT * FROM ${set_entries}
