"""Reference SQL building blocks.

Several jobs carry a DuckDB statement that states their result in a
different form (correlated subqueries and EXISTS tests instead of windows
and joins).  Tests run both over the same tables and compare the rows.  The
tables are visible to the SQL under their own names: prints, taps, pays,
landing_lines.
"""

# Conformed feeds: d is the date read from the first ten characters, vp the
# offer; cal holds the anchor, the Monday of the newest print day's week.
FEED_CTES = """
WITH pr AS (
  SELECT user_id, CAST(try_strptime(substr(day, 1, 10), '%Y-%m-%d') AS DATE) AS d, day AS day_text,
         event_data.value_prop AS vp, event_data.position AS position
  FROM prints
), ta AS (
  SELECT user_id, CAST(try_strptime(substr(day, 1, 10), '%Y-%m-%d') AS DATE) AS d, day AS day_text,
         event_data.value_prop AS vp, event_data.position AS position
  FROM taps
), pa AS (
  SELECT user_id, CAST(try_strptime(substr(pay_date, 1, 10), '%Y-%m-%d') AS DATE) AS d, pay_date AS day_text,
         value_prop AS vp, total
  FROM pays
), cal AS (
  SELECT CAST(date_trunc('week', max(d)) AS DATE) AS a FROM pr
)
"""


def features_sql(target_filter: str) -> str:
    """Per-print features for the prints ``target_filter`` keeps (alias t)."""
    return FEED_CTES + f"""
, target AS (SELECT pr.* FROM pr, cal WHERE {target_filter})
SELECT t.user_id, t.d AS day, t.vp AS value_prop, t.position,
  CAST(EXISTS (SELECT 1 FROM ta WHERE ta.user_id = t.user_id AND ta.vp = t.vp AND ta.d = t.d) AS INTEGER) AS clicked,
  (SELECT count(*) FROM pr h WHERE h.user_id = t.user_id AND h.vp = t.vp AND h.d BETWEEN t.d - 21 AND t.d - 1) AS views_3w,
  (SELECT count(*) FROM ta h WHERE h.user_id = t.user_id AND h.vp = t.vp AND h.d BETWEEN t.d - 21 AND t.d - 1) AS clicks_3w,
  (SELECT count(*) FROM pa h WHERE h.user_id = t.user_id AND h.vp = t.vp AND h.d BETWEEN t.d - 21 AND t.d - 1) AS pays_3w,
  (SELECT CAST(coalesce(sum(h.total), 0) AS DECIMAL(38,2)) FROM pa h
    WHERE h.user_id = t.user_id AND h.vp = t.vp AND h.d BETWEEN t.d - 21 AND t.d - 1) AS amount_3w
FROM target t
"""
