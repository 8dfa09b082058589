WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text,
           count(*) OVER (PARTITION BY source) AS site_pages,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT page, source, site_pages, unnest(lines) AS line,
           (generate_subscripts(lines, 1) - 1)::INT AS place
    FROM numbered
), counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS line_pages
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
          FROM lines)
), cleaned AS (
    SELECT page,
           string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes) AS kept_text,
           list(place ORDER BY place) FILTER (goes) AS places
    FROM (SELECT *, bare <> '' AND line_pages >= 4 AND line_pages / site_pages > 0.01 AS goes
          FROM counted)
    GROUP BY page
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN coalesce(kept_text, '') END AS text,
       coalesce(places, []) AS dropped_lines
FROM numbered JOIN cleaned USING (page)
