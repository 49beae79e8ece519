-- Every data line of the landed CSV files, with its fields by header name if their number fits.
WITH files AS (
    SELECT file_name,
           list_filter(regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n'), lambda l: l <> '') AS lines
    FROM bronze_files
), lines AS (
    SELECT file_name, generate_subscripts(lines, 1) AS number, unnest(lines) AS line FROM files
), split AS (
    SELECT *, list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM lines
)
SELECT data.file_name, data.line, header.fields AS names,
       CASE WHEN len(data.fields) = len(header.fields) THEN data.fields END AS fields
FROM split AS data JOIN split AS header ON data.file_name = header.file_name AND header.number = 1
WHERE data.number > 1
