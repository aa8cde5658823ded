SELECT *, read_at::DATE AS visit_date
FROM ${cleaned_reads}
WHERE is_valid AND direction = 'in' AND ds_sigla IS NOT NULL AND read_at IS NOT NULL
