SELECT source, file_name, line, flaw FROM ${checked_extract_lines} WHERE flaw IS NOT NULL
