-- Every way an address is written, with the lowest stored id of the dwelling it names.
WITH texts AS (
    SELECT address FROM address UNION SELECT address FROM observations
), spaced AS (
    SELECT address, trim(regexp_replace(lower(address), '[ \x{A0}\x{202F}]+', ' ', 'g'), ' ') AS t
    FROM texts WHERE address IS NOT NULL
), numbered AS (
    SELECT address, regexp_replace(
        regexp_replace(replace(regexp_replace(t, ' ?/ ?', '/', 'g'), ' ,', ','), '^unit ', ''),
        '^([0-9]+),? ([0-9]+) ', '\1/\2 ') AS t
    FROM spaced
), split AS (
    SELECT address, t, regexp_extract(t, '(?:^| )([^ ,]*),[^,]*$', 1) AS kind, regexp_extract(t, ',[^,]*$') AS suburb
    FROM numbered
), short AS (
    SELECT * FROM (VALUES ('street', 'st'), ('road', 'rd'), ('avenue', 'ave'), ('crescent', 'cres'),
                          ('court', 'ct'), ('place', 'pl'), ('drive', 'dr'), ('terrace', 'tce')) AS s(kind, brief)
), keyed AS (
    SELECT address, CASE WHEN brief IS NULL THEN t
                         ELSE left(t, length(t) - length(suburb) - length(kind)) || brief || suburb END AS dwelling
    FROM split LEFT JOIN short USING (kind)
), homes AS (
    SELECT dwelling, min(address_id) AS address_id FROM keyed JOIN address USING (address) GROUP BY dwelling
)
SELECT address, address_id FROM keyed LEFT JOIN homes USING (dwelling)
