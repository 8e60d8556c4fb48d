"""DuckDB SQL for the plan-versus-actual queries."""

from studypace.plans.inputs_sql import (
    ACTIVITY,
    CHANGES,
    MONTH,
    PLAN,
    SUBJECT_PLAN,
    WEEK,
    YEAR_START,
    cast_doubles,
    rate,
    summed,
)

_LEDGER = f"""(
    SELECT learner_id, date, coalesce(hours, 0) AS planned, coalesce(actual, 0) AS actual
    FROM {PLAN} LEFT JOIN {summed(ACTIVITY, "learner_id, date")} USING (learner_id, date))"""

PLAN_VS_ACTUAL_WEEKLY = f"""
    SELECT learner_id, week, {cast_doubles("planned", "actual")}, {rate("actual", "planned")} AS plan_rate,
           (actual - planned)::DOUBLE AS over_plan
    FROM (SELECT learner_id, {WEEK} AS week, sum(planned) AS planned, sum(actual) AS actual
          FROM {_LEDGER} GROUP BY ALL)"""

FISCAL_YEAR_PROGRESS = f"""
    SELECT learner_id, date, {cast_doubles("planned_to_date", "actual_to_date")},
           (actual_to_date - planned_to_date)::DOUBLE AS balance, {rate("actual_to_date", "year_plan")} AS year_rate
    FROM (SELECT *, sum(planned) OVER so_far AS planned_to_date, sum(actual) OVER so_far AS actual_to_date,
                 sum(planned) OVER (PARTITION BY learner_id) AS year_plan
          FROM {_LEDGER} WINDOW so_far AS (PARTITION BY learner_id ORDER BY date))"""

CATCH_UP_PLAN = f"""
    WITH ledger AS MATERIALIZED {_LEDGER},
    behind AS (SELECT learner_id, sum(planned - actual) AS shortfall FROM ledger WHERE year(date) = 2024 GROUP BY ALL)
    SELECT learner_id, date, {cast_doubles("shortfall", "planned")},
           shortfall::DOUBLE * planned / sum(planned) OVER (PARTITION BY learner_id) AS extra,
           planned + extra AS revised
    FROM ledger JOIN behind USING (learner_id) WHERE year(date) = 2025 AND planned > 0 AND shortfall > 0"""

CARRYOVER_BACKLOG = f"""
    WITH RECURSIVE ledger AS MATERIALIZED {_LEDGER},
    carried AS (
        SELECT DISTINCT learner_id, {YEAR_START} - 1 AS date, 0::DECIMAL(38, 4) AS backlog, 0 AS days_behind FROM ledger
        UNION ALL
        SELECT l.learner_id, l.date, greatest(backlog + planned - actual, 0),
               if(backlog + planned - actual > 0, days_behind + 1, 0)
        FROM carried c JOIN ledger l ON l.learner_id = c.learner_id AND l.date = c.date + 1)
    SELECT learner_id, date, {cast_doubles("planned", "actual", "backlog")}, days_behind
    FROM ledger JOIN carried USING (learner_id, date)"""

MISSED_PLAN_SPELLS = f"""
    SELECT learner_id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS missed_days,
           sum(planned)::DOUBLE AS missed_hours
    FROM (SELECT *, max(date) FILTER (actual > 0) OVER (PARTITION BY learner_id ORDER BY date) AS last_studied
          FROM {_LEDGER} WHERE planned > 0)
    WHERE actual <= 0 GROUP BY learner_id, last_studied HAVING missed_days >= 3"""

SCHEDULE_CHANGE_EFFECT = f"""
    WITH starts AS (
        SELECT DISTINCT learner_id, apply_start_dt FROM {CHANGES}
        WHERE apply_start_dt BETWEEN DATE '2024-04-29' AND DATE '2025-03-04'),
    spans AS (
        SELECT learner_id, apply_start_dt,
               sum(planned) FILTER (date < apply_start_dt) AS planned_before,
               sum(planned) FILTER (date >= apply_start_dt) AS planned_after,
               sum(actual) FILTER (date < apply_start_dt) AS actual_before,
               sum(actual) FILTER (date >= apply_start_dt) AS actual_after
        FROM starts JOIN {_LEDGER} USING (learner_id) WHERE date - apply_start_dt BETWEEN -28 AND 27 GROUP BY ALL)
    SELECT learner_id, apply_start_dt, {cast_doubles("planned_before", "planned_after", "actual_before", "actual_after")},
           (actual_after - actual_before)::DOUBLE / nullif(planned_after - planned_before, 0) AS uptake
    FROM spans"""

SUBJECT_PLAN_VS_ACTUAL = f"""
    WITH months AS (
        SELECT p.learner_id, p.category, month_start, coalesce(sum(hours), 0) AS planned,
               coalesce(sum(actual), 0) AS actual
        FROM (SELECT *, {MONTH} AS month_start FROM {SUBJECT_PLAN}) p
        LEFT JOIN {summed(ACTIVITY, "learner_id, category, date")} a
            ON a.learner_id = p.learner_id AND a.date = p.date AND a.category IS NOT DISTINCT FROM p.category
        GROUP BY ALL)
    SELECT learner_id, category, month_start, {cast_doubles("planned", "actual")}, {rate("actual", "planned")} AS plan_rate,
           (actual - planned)::DOUBLE AS over_plan
    FROM months"""

YEAR_END_OUTLOOK = f"""
    WITH spans AS (
        SELECT learner_id, sum(planned) FILTER (age > 0) AS due, sum(actual) FILTER (age > 0) AS done,
               sum(greatest(planned, 0)) FILTER (age <= 0) AS ahead,
               sum(planned) FILTER (age BETWEEN 1 AND 28) AS due_lately,
               sum(actual) FILTER (age BETWEEN 1 AND 28) AS done_lately
        FROM (SELECT *, DATE '2025-01-01' - date AS age FROM {_LEDGER}) GROUP BY ALL)
    SELECT learner_id, due::DOUBLE AS planned_to_date, done::DOUBLE AS actual_to_date,
           (due - done)::DOUBLE AS shortfall, ahead::DOUBLE AS planned_ahead,
           {rate("done_lately", "due_lately")} AS recent_rate, {rate("due + ahead - done", "ahead")} AS required_rate,
           done + done_lately::DOUBLE / nullif(due_lately, 0) * ahead AS projected_actual
    FROM spans"""
