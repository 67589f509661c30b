-- A lambda from a title to its match key. strip_accents leaves Hangul composed, so its syllables
-- are taken apart at the end.
lambda raw_title: coalesce(array_to_string(list_transform(
    regexp_extract_all(array_to_string(list_filter(
        regexp_extract_all(
            regexp_replace(
                strip_accents(lower(left(raw_title, 500))), '<[\pL\pN_][^>\n]*>', '', 'g'),
            '[\pL\pN_]+'),
        lambda word: NOT list_contains(
            ['the', 'a', 'an', 'of', 'to', 'in', 'for', 'on', 'by', 'with', 'at', 'from'], word)
    ), ''), '\pL'),
    lambda letter: CASE WHEN unicode(letter) BETWEEN 44032 AND 55203 THEN
        chr(4352 + (unicode(letter) - 44032) // 588)
        || chr(4449 + (unicode(letter) - 44032) % 588 // 28)
        || if((unicode(letter) - 44032) % 28 = 0, '', chr(4519 + (unicode(letter) - 44032) % 28))
    ELSE letter END
), ''), '')
