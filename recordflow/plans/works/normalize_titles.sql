SELECT source, record_id, list_transform([title], {{title_normaliser}})[1] AS normalized_title
FROM (
    SELECT 'registry' AS source, record_id, title[1] AS title FROM registry_records
    UNION ALL SELECT 'biomed', record_id, medlinecitation.article.articletitle FROM biomed_records
    UNION ALL SELECT 'repository', record_id, metadata.dc.title[1] FROM repository_records)
