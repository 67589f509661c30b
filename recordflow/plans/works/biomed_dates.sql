SELECT record_id, dates[1] AS publication_date, dates[2] AS created_date, dates[3] AS updated_date
FROM (
    SELECT record_id, list_transform([
        medlinecitation.article.journal.journalissue.pubdate,
        medlinecitation.datecompleted,
        medlinecitation.daterevised], {{date_builder}}) AS dates
    FROM biomed_records)
