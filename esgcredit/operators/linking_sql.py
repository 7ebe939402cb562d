"""Reference SQL (DuckDB dialect) for the candidate-scoring job in
``linking.py``.  Whitespace stripping uses the regular-expression ``\\s``
class, which covers the whitespace found in the map and search tables."""

LINK_SCORES_SQL = r"""
WITH cands AS (
  SELECT search_id, issuer_name,
         unnest(range(len(candidates))) AS position, unnest(candidates) AS c
  FROM search_results
),
tok AS (
  SELECT search_id, CAST(position AS INTEGER) AS position, c.symbol AS symbol, c.exchange AS exchange,
    c.quote_type AS quote_type,
    list_distinct(list_filter(regexp_extract_all(lower(coalesce(issuer_name, '')), '[a-z0-9]+'),
                              lambda t: length(t) >= 2)) AS it,
    list_distinct(list_filter(regexp_extract_all(lower(coalesce(c.shortname, '')), '[a-z0-9]+'),
                              lambda t: length(t) >= 2)) AS st,
    upper(regexp_replace(coalesce(c.exchange, ''), '^\s+|\s+$', '', 'g')) AS ex
  FROM cands
),
scored AS (
  SELECT *,
    CAST(CASE WHEN len(it) > 0 AND len(st) > 0 THEN floor(100 * len(list_intersect(it, st)) / len(it)) ELSE 0 END
         AS INTEGER) AS overlap,
    CASE ex WHEN 'CPH' THEN 100 WHEN 'OSL' THEN 98 WHEN 'HEL' THEN 96 WHEN 'ICE' THEN 94 WHEN 'EBS' THEN 90
            WHEN 'LSE' THEN 86 WHEN 'PAR' THEN 84 WHEN 'AMS' THEN 84 WHEN 'NMS' THEN 82 WHEN 'NYQ' THEN 82
            WHEN 'FRA' THEN 80 WHEN 'MUN' THEN 78 WHEN 'DUS' THEN 78 WHEN 'HAM' THEN 76 WHEN 'BER' THEN 76
            WHEN 'IOB' THEN 60 WHEN 'CXE' THEN 58 WHEN 'DXE' THEN 58 WHEN 'NEO' THEN 55 WHEN 'BUE' THEN 52
            WHEN 'PNK' THEN 35 ELSE 40 END AS priority
  FROM tok
)
SELECT search_id, position, symbol, exchange, overlap, CAST(priority AS INTEGER) AS priority,
  CAST(priority + overlap AS INTEGER) AS score,
  upper(regexp_replace(coalesce(quote_type, ''), '^\s+|\s+$', '', 'g')) IN ('', 'EQUITY') AS eligible
FROM scored"""
