-- The winning record of each pmid, with its dates.
SELECT * FROM biomed_records JOIN ({{biomed_dates}}) USING (record_id)
WHERE medlinecitation.pmid._value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY medlinecitation.pmid._value ORDER BY updated_date DESC NULLS LAST, record_id) = 1
