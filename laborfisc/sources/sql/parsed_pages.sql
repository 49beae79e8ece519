-- Every cube file with its objects as maps; null unless the body is a non-empty array of objects.
SELECT file_id, file_name,
       regexp_extract(file_name, '^(pnad|censo)_(.*)[.]json$', 2) AS tabela_id,
       CASE WHEN len(records) > 0 AND list_count(records) = len(records) THEN records END AS records
FROM (
    SELECT *, TRY_CAST(CASE WHEN json_valid(body) THEN body END::JSON AS MAP(VARCHAR, VARCHAR)[]) AS records
    FROM cube_files
)
