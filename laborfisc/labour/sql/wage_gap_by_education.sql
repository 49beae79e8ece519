SELECT gaps.*, participacao_feminina_pct
FROM ${education_gaps} AS gaps LEFT JOIN ${female_share_by_education} USING (escolaridade)
