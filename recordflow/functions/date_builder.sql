-- A lambda from a struct of year, month and day texts to a date.
lambda parts: CASE
    WHEN regexp_full_match(
        trim(concat_ws('-', parts.year, parts.month, parts.day), ' '), '\d{4}(-\d{1,2}){0,2}')
    AND NOT starts_with(trim(concat_ws('-', parts.year, parts.month, parts.day), ' '), '0000')
    THEN try_strptime(
        trim(concat_ws('-', parts.year, parts.month, parts.day), ' '),
        ['%Y-%m-%d', '%Y-%m', '%Y'])::DATE
END
