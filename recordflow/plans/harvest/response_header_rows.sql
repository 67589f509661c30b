SELECT
    doi, unnest(map_keys(headers)) AS header_name, unnest(map_values(headers)) AS header_value,
    status
FROM publisher_pages
