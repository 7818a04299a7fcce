SELECT * REPLACE (regexp_replace(trim(attributes, ' '), '(?s)\A.|.\z', '', 'g') AS attributes)
FROM clickstream
