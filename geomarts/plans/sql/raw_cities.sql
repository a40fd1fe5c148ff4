-- The lines of the raw city file as names and numbers.
WITH split AS (
    SELECT list_transform(
        regexp_extract_all(line || ';', ' *("(?:[^"]|"")*"|[^;]*?) *;', 1),
        lambda f:
            trim(if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f), ' ')
    ) AS fields
    FROM city_lines
    WHERE trim(line, ' ') <> '' AND line <> 'city;lat;lng'
), parsed AS (
    SELECT fields, list_transform(
        fields,
        lambda f: try_cast(replace(regexp_extract(f, '^[+-]?\d+([,.]\d+)?$'), ',', '.') AS DOUBLE)
    ) AS numbers
    FROM split
)
SELECT nullif(fields[1], '') AS city, numbers[2] AS lat, numbers[3] AS lon FROM parsed
