SELECT * FROM ${checked_sheet}
