-- What the recorded pages answer for the DOIs in `asked`, without the time and the stored copy.
WITH tried AS (
    SELECT asked.doi AS asked_doi, page.*,
        CASE WHEN page.doi IS NULL THEN 'not found'
            WHEN failure IS NOT NULL THEN failure
            WHEN elapsed_ms > 60000 THEN 'timeout' END AS error
    FROM asked LEFT JOIN publisher_pages page ON page.doi = lower(asked.doi)
)
SELECT
    asked_doi AS doi, 'https://doi.example/' || asked_doi AS url, status AS code,
    (elapsed_ms / 1000)::FLOAT AS elapsed, final_url AS resolved_url,
    headers['content-type'] AS content_type,
    coalesce(contains(lower(html), 'captcha'), false) AS is_soft_block, error
FROM tried WHERE error IS NULL
UNION ALL BY NAME SELECT asked_doi AS doi, error FROM tried WHERE error IS NOT NULL
