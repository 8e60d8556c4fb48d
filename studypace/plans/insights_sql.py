"""DuckDB SQL for the study habit, school and data quality queries that have exact results."""

from studypace.plans.inputs_sql import (
    ACTIVITY,
    FISCAL_YEAR,
    HOLIDAYS,
    LOG_DATE,
    MEASURES,
    MONDAY,
    MONTH,
    HOURS_WITH_RATE,
    SUBJECTS,
    SUMS,
    YEAR_ACTIVITY,
    YEAR_END,
    YEAR_START,
    cast_doubles,
    rate,
    summed,
)

_DAILY_SUMS = summed(ACTIVITY, "learner_id, date")
_IS_CORE = f"list_contains({SUBJECTS}, category)"
_SUBJECT_NO = f"list_position({SUBJECTS}, category)"

TARGET_STREAKS = f"""
    WITH met AS (
        SELECT *, lag(date) OVER (PARTITION BY learner_id ORDER BY date) IS DISTINCT FROM date - 1 AS opens
        FROM {_DAILY_SUMS} WHERE target > 0 AND actual >= target),
    runs AS (
        SELECT learner_id, first_day, max(date) AS last_day, count(*)::INT AS days
        FROM (SELECT *, max(date) FILTER (opens) OVER (PARTITION BY learner_id ORDER BY date) AS first_day FROM met)
        GROUP BY ALL)
    SELECT learner_id, sum(days)::INT AS met_days, count(*)::INT AS streaks, max(days) AS longest_days,
           first(first_day ORDER BY days DESC, first_day) AS longest_start,
           first(last_day ORDER BY days DESC, first_day) AS longest_end
    FROM runs GROUP BY ALL"""

ROLLING_ACHIEVEMENT = f"""
    SELECT learner_id, date, {cast_doubles("actual_7", "target_7")}, {rate("actual_7", "target_7")} AS rate_7,
           {cast_doubles("actual_28", "target_28")}, {rate("actual_28", "target_28")} AS rate_28
    FROM (SELECT *, sum(actual) OVER one_week AS actual_7, sum(target) OVER one_week AS target_7,
                 sum(actual) OVER four_weeks AS actual_28, sum(target) OVER four_weeks AS target_28
          FROM {_DAILY_SUMS}
          WINDOW one_week AS (PARTITION BY learner_id ORDER BY date RANGE INTERVAL 6 DAY PRECEDING),
                 four_weeks AS (PARTITION BY learner_id ORDER BY date RANGE INTERVAL 27 DAY PRECEDING))"""

WEEKLY_COMPARISON = f"""
    WITH weekly AS {summed(ACTIVITY, f"learner_id, category, {MONDAY} AS week_start")}
    SELECT w.learner_id, w.category, w.week_start, w.actual::DOUBLE AS actual, p.actual::DOUBLE AS previous_actual,
           y.actual::DOUBLE AS year_ago_actual, (w.actual - p.actual)::DOUBLE AS week_change,
           (w.actual - y.actual)::DOUBLE AS year_change
    FROM weekly w
    LEFT JOIN weekly p
        ON p.learner_id = w.learner_id AND p.category IS NOT DISTINCT FROM w.category
            AND p.week_start = w.week_start - 7
    LEFT JOIN weekly y
        ON y.learner_id = w.learner_id AND y.category IS NOT DISTINCT FROM w.category
            AND y.week_start = w.week_start - 364"""

WEAKEST_SUBJECT = f"""
    WITH RECURSIVE weakest AS MATERIALIZED (
        SELECT learner_id, month_start, category, (actual - target)::DOUBLE AS over_target
        FROM {summed(ACTIVITY, f"learner_id, {MONTH} AS month_start, category")} WHERE {_IS_CORE} AND actual < target
        QUALIFY row_number() OVER (PARTITION BY learner_id, month_start ORDER BY actual - target, {_SUBJECT_NO}) = 1),
    runs AS (
        SELECT *, 1 AS months FROM weakest
        UNION ALL
        SELECT w.*, months + 1 FROM runs r JOIN weakest w
            ON w.learner_id = r.learner_id AND w.category = r.category
                AND w.month_start = r.month_start + INTERVAL 1 MONTH)
    SELECT * EXCLUDE (months), max(months) AS months_running FROM runs GROUP BY ALL"""

UNUSUAL_STUDY_DAYS = f"""
    WITH days AS (
        SELECT learner_id, date, sum(actual)::DECIMAL(36, 6) AS actual
        FROM {ACTIVITY} WHERE actual NOTNULL GROUP BY ALL),
    centres AS (SELECT learner_id, median(actual) AS median_actual FROM days GROUP BY ALL HAVING count(*) >= 14),
    spreads AS (
        SELECT learner_id, median_actual, median(abs(actual - median_actual)) AS spread
        FROM days JOIN centres USING (learner_id) GROUP BY ALL)
    SELECT learner_id, date, {cast_doubles("actual", "median_actual", "spread")},
           (actual - median_actual)::DOUBLE / spread AS score
    FROM days JOIN spreads USING (learner_id) WHERE spread > 0 AND abs(actual - median_actual) > 5 * spread"""

DAY_TYPE_ACHIEVEMENT = f"""
    SELECT fiscal_year, day_type, category, learner_days, {HOURS_WITH_RATE}, actual::DOUBLE / learner_days AS hours_per_day
    FROM (SELECT {FISCAL_YEAR} AS fiscal_year,
                 CASE WHEN isodow(date) > 5 THEN 'weekend' WHEN holiday_name NOTNULL THEN 'holiday' ELSE 'working' END
                     AS day_type,
                 category, count(DISTINCT (learner_id, date)) AS learner_days, {SUMS}
          FROM {ACTIVITY} LEFT JOIN {HOLIDAYS} USING (date) GROUP BY ALL)"""

ACHIEVEMENT_TREND = f"""
    SELECT learner_id, category, count(*)::INT AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
           if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
    FROM (SELECT *, (date - {YEAR_START}) / 7 AS x, (actual - target)::DOUBLE AS y
          FROM {summed(YEAR_ACTIVITY, "learner_id, category, date")})
    GROUP BY ALL HAVING points >= 10"""

SMOOTHED_WEEKLY_HOURS = f"""
    WITH RECURSIVE weekly AS MATERIALIZED
        {summed(f"(FROM {YEAR_ACTIVITY} WHERE date < {YEAR_END})", f"learner_id, category, {MONDAY} AS monday")},
    steps AS (
        SELECT learner_id, category, min(monday) AS monday, 1 AS weeks, arg_min(actual, monday)::DOUBLE AS level,
               0::DOUBLE AS trend
        FROM weekly GROUP BY learner_id, category
        UNION ALL
        SELECT s.learner_id, s.category, s.monday + 7, weeks + 1,
               0.3 * coalesce(actual, 0)::DOUBLE + 0.7 * (level + trend) AS next_level,
               0.1 * (next_level - level) + 0.9 * trend
        FROM steps s LEFT JOIN weekly w
            ON w.learner_id = s.learner_id AND w.category IS NOT DISTINCT FROM s.category AND w.monday = s.monday + 7
        WHERE s.monday < DATE '2025-03-24')
    SELECT learner_id, category, weeks, level, trend, greatest(level + 4 * trend, 0) AS projected
    FROM steps WHERE monday = DATE '2025-03-24'"""

SUBJECT_CORRELATION = f"""
    WITH weekly AS (
        SELECT *, {_SUBJECT_NO} AS subject_no, (actual - target)::DOUBLE AS lead
        FROM {summed(YEAR_ACTIVITY, f"learner_id, {MONDAY} AS monday, category")})
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS learner_weeks,
           if(min(a.lead) < max(a.lead) AND min(b.lead) < max(b.lead), corr(a.lead, b.lead), NULL) AS correlation
    FROM weekly a JOIN weekly b USING (learner_id, monday) WHERE a.subject_no < b.subject_no GROUP BY ALL"""

SCHOOL_ROLLUP = f"""
    SELECT level, district, school_id, grade, active_learners, {MEASURES} FROM (
        SELECT CASE grouping(district, school_id, grade) WHEN 0 THEN 'grade' WHEN 1 THEN 'school' WHEN 3 THEN 'district'
                    ELSE 'all' END AS level,
               district, school_id, grade, count(DISTINCT learner_id) AS active_learners, {SUMS}
        FROM {YEAR_ACTIVITY} LEFT JOIN learners USING (learner_id) LEFT JOIN schools USING (school_id)
        GROUP BY ROLLUP (district, school_id, grade) HAVING count(*) > 0)"""

SCHOOL_LEADERBOARD = f"""
    SELECT school_id, week,
           row_number() OVER (PARTITION BY school_id, week ORDER BY {rate()} DESC, actual DESC, learner_id)::INT
               AS place,
           learner_id, {HOURS_WITH_RATE}
    FROM {summed(YEAR_ACTIVITY, "learner_id, week")} JOIN learners USING (learner_id)
    WHERE target > 0 AND school_id IS NOT NULL QUALIFY place <= 10"""

ORDER_CATEGORIES = f"""
    SELECT *, row_number() OVER (PARTITION BY school_id ORDER BY category_rank NULLS LAST, category NULLS LAST)::INT
               AS display_no
    FROM (SELECT school_id, category, count(*) AS log_rows,
                 if(category NOTNULL, list_position(coalesce(subject_order, {SUBJECTS}), category), NULL)
                     AS category_rank
          FROM {YEAR_ACTIVITY} JOIN learners USING (learner_id) JOIN schools USING (school_id) GROUP BY ALL)"""

ACHIEVEMENT_PERCENTILES = f"""
    SELECT category, learner_id, {rate()} AS achievement_rate, count(*) OVER (PARTITION BY category) AS peers,
           rank() OVER (PARTITION BY category ORDER BY achievement_rate DESC) AS standing,
           100 * cume_dist() OVER (PARTITION BY category ORDER BY achievement_rate) AS percentile
    FROM {summed(YEAR_ACTIVITY, "category, learner_id")} WHERE target > 0"""

COHORT_RETENTION = f"""
    WITH members AS (
        SELECT learner_id, date_trunc('month', joined_on)::DATE AS cohort_month,
               count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM learners)
    SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since, cohort_size,
           count(DISTINCT learner_id) AS active_learners, count(DISTINCT learner_id) / cohort_size AS retention
    FROM members JOIN {ACTIVITY} USING (learner_id) WHERE actual > 0 AND date >= cohort_month GROUP BY 1, 2, 3"""

LOG_QUALITY_REPORT = f"""
    SELECT date_trunc('month', received_at)::DATE AS month_start, count(*) AS entries,
           sum(copies - 1)::BIGINT AS repeats,
           count(*) FILTER (date IS NULL) AS bad_dates,
           count(*) FILTER (date > received_at::DATE) AS future_dates,
           count(*) FILTER (date < received_at::DATE - 7) AS late_entries,
           count(*) FILTER ({_IS_CORE} IS NOT TRUE) AS other_categories,
           count(*) FILTER (actual IS NULL OR target IS NULL) AS blank_hours,
           count(*) FILTER (actual NOT BETWEEN 0 AND 24 OR target NOT BETWEEN 0 AND 24) AS odd_hours,
           count(*) FILTER (learner_id NOT IN (SELECT learner_id FROM learners)) AS unknown_learners
    FROM (SELECT *, {LOG_DATE} AS date, count(*) AS copies FROM study_log GROUP BY ALL) GROUP BY 1"""

HEAVY_ACCOUNTS = """
    SELECT month_start, learner_id, (sum(sent) OVER (PARTITION BY month_start))::BIGINT AS month_rows,
           sent AS estimated_rows
    FROM (SELECT date_trunc('month', received_at)::DATE AS month_start, learner_id, count(*) AS sent
          FROM study_log GROUP BY ALL)
    QUALIFY sent * 100 >= month_rows"""
