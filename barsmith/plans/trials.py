"""Jobs over recorded tuning trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import trials as TR
from barsmith.plans import table


def best_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.best_so_far(table(spark, data_dir, "tuning_trials"))


BEST_SO_FAR_SQL = """
SELECT study, trial_no, value, min(value) OVER (PARTITION BY study ORDER BY trial_no
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_value
FROM tuning_trials WHERE value IS NOT NULL"""


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.best_trial(table(spark, data_dir, "tuning_trials"))


BEST_TRIAL_SQL = """
SELECT study, arg_min(trial_id, (value, trial_no)) AS trial_id, arg_min(trial_no, (value, trial_no)) AS trial_no,
  min(value) AS value, arg_min(params, (value, trial_no)) AS params, count(*) AS complete
FROM tuning_trials WHERE value IS NOT NULL GROUP BY study"""


def param_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.param_importance(table(spark, data_dir, "tuning_trials"))


PARAM_IMPORTANCE_SQL = """
WITH v AS (SELECT study, trial_no, value, params FROM tuning_trials WHERE value IS NOT NULL),
s AS (SELECT study, count(*) AS n, avg(value) AS mu, var_pop(value) * count(*) AS total FROM v GROUP BY study
      HAVING count(*) >= 2),
l AS (SELECT v.study, v.trial_no, v.value, e.key AS param, e.value AS pv
      FROM v, unnest(map_entries(v.params)) AS t(e)),
r AS (SELECT l.*, s.n, s.mu, s.total,
        floor(4 * (row_number() OVER (PARTITION BY l.study, param ORDER BY pv, trial_no) - 1) / s.n) AS bin
      FROM l JOIN s USING (study)),
b AS (SELECT study, param, count(*) AS c, avg(value) AS bm, any_value(mu) AS mu, any_value(total) AS total
      FROM r GROUP BY study, param, bin),
sh AS (SELECT study, param, CASE WHEN any_value(total) > 0 THEN sum(c * (bm - mu) ^ 2) / any_value(total) ELSE 0 END AS share
       FROM b GROUP BY study, param)
SELECT study, param, CASE WHEN sum(share) OVER (PARTITION BY study) > 0
  THEN share / sum(share) OVER (PARTITION BY study) ELSE 0 END AS importance FROM sh"""


def study_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.study_summary(table(spark, data_dir, "tuning_trials"))


STUDY_SUMMARY_SQL = """
SELECT study, any_value(model) AS model,
  substring(study, strpos(study, '/') + 1, length(study) - strpos(study, '/') - strpos(reverse(study), '/')) AS venue,
  count(*) AS trials, count(*) FILTER (WHERE state = 'COMPLETE') AS complete,
  count(*) FILTER (WHERE state = 'FAIL') AS failed, count(*) FILTER (WHERE state = 'PRUNED') AS pruned,
  count(*) FILTER (WHERE state = 'RUNNING') AS running, min(value) AS best_value,
  median((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0) AS median_duration_s
FROM tuning_trials GROUP BY study"""
