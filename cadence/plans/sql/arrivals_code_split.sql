-- Each record's validity and first failing check: state, country, then port.
WITH l AS (SELECT line_no, line FROM label_file_lines),
opens AS (SELECT line_no AS open_no, upper(line) LIKE '%I94VISA%' AS is_visa FROM l WHERE line LIKE '%/*%'),
closes AS (SELECT line_no AS close_no FROM l WHERE line LIKE '%*/%'),
comments AS (
    SELECT o.open_no, o.is_visa,
           coalesce((SELECT min(c.close_no) FROM closes c WHERE c.close_no >= o.open_no), 4611686018427387904) AS close_no
    FROM opens o
),
flagged AS (
    SELECT l.line_no, l.line, c.open_no IS NOT NULL AS in_comment, c.is_visa
    FROM l LEFT JOIN comments c ON l.line_no BETWEEN c.open_no AND c.close_no
),
code_lines AS (SELECT line_no, line FROM flagged WHERE NOT in_comment),
headers AS (
    SELECT line_no AS start_no, regexp_extract(line, '^\s*(?i:value)\s+\$?([A-Za-z0-9_]+)', 1) AS domain
    FROM code_lines WHERE regexp_matches(line, '^\s*(?i:value)\s+\$?([A-Za-z0-9_]+)')
),
semis AS (
    SELECT line_no AS end_no FROM code_lines
    WHERE regexp_replace(line, '''(?:[^'']|'''')*''', '', 'g') LIKE '%;%'
),
blocks AS (
    SELECT h.start_no, h.domain,
           coalesce((SELECT min(s.end_no) FROM semis s WHERE s.end_no >= h.start_no), 4611686018427387904) AS end_no
    FROM headers h
),
entries AS (
    SELECT c.line_no, b.domain,
           trim(regexp_replace(regexp_extract(c.line, '^\s*(''(?:[^'']|'''')*''|[^\s='']+)\s*=\s*''((?:[^'']|'''')*)''', 1), '^''|''$', '', 'g')) AS code,
           trim(replace(regexp_extract(c.line, '^\s*(''(?:[^'']|'''')*''|[^\s='']+)\s*=\s*''((?:[^'']|'''')*)''', 2), '''''', '''')) AS label
    FROM code_lines c JOIN blocks b ON c.line_no BETWEEN b.start_no AND b.end_no
    WHERE regexp_matches(c.line, '^\s*(''(?:[^'']|'''')*''|[^\s='']+)\s*=\s*''((?:[^'']|'''')*)''')
),
visas AS (
    SELECT line_no, 'i94visa' AS domain,
           regexp_extract(line, '^\s*([0-9]+)\s*=\s*(.*?)\s*(?:\*/)?\s*$', 1) AS code,
           trim(regexp_extract(line, '^\s*([0-9]+)\s*=\s*(.*?)\s*(?:\*/)?\s*$', 2)) AS label
    FROM flagged
    WHERE in_comment AND is_visa AND regexp_matches(line, '^\s*([0-9]+)\s*=\s*(.*?)\s*(?:\*/)?\s*$')
),
all_rows AS (SELECT * FROM entries UNION ALL SELECT * FROM visas),
codes AS (
    SELECT domain, code, arg_min(label, line_no) AS label
    FROM all_rows
    GROUP BY domain, code
),
checked AS (
    SELECT r.cicid,
           s.label IS NOT NULL AS state_ok,
           c.label IS NOT NULL AND NOT (starts_with(c.label, 'INVALID') OR starts_with(c.label, 'Collapsed')
                                        OR starts_with(c.label, 'No Country Code')) AS country_ok,
           p.label IS NOT NULL AND NOT (starts_with(p.label, 'Collapsed') OR starts_with(p.label, 'No PORT Code')) AS port_ok
    FROM arrival_records r
    LEFT JOIN (SELECT code, label FROM codes WHERE domain = 'i94addrl') s ON r.i94addr = s.code
    LEFT JOIN (SELECT code, label FROM codes WHERE domain = 'i94cntyl') c ON CAST(CAST(r.i94cit AS INTEGER) AS VARCHAR) = c.code
    LEFT JOIN (SELECT code, label FROM codes WHERE domain = 'i94prtl') p ON r.i94port = p.code
)
SELECT cicid, state_ok AND country_ok AND port_ok AS valid,
       CASE WHEN NOT state_ok THEN 'state' WHEN NOT country_ok THEN 'country' WHEN NOT port_ok THEN 'port' END AS reason
FROM checked
