"""Reference SQL (DuckDB dialect) stating what the registry jobs return."""

_LATEST_METRIC = """
latest AS (
  SELECT run_id, key, arg_max(value, (step, timestamp, value)) AS value
  FROM run_metrics GROUP BY run_id, key)"""

_METRIC_KEYS = [f"{p}_{m}" for p in ("train", "val")
                for m in ("num_dialogs", "logloss", "accuracy", "roc_auc", "f1")]


def _metric_col(key: str) -> str:
    pick = f"max(l.value) FILTER (WHERE l.key = '{key}')"
    if key.endswith("num_dialogs"):
        return f"TRY_CAST({pick} AS BIGINT) AS {key}"
    return f"{pick}::DOUBLE AS {key}"


RUN_METRIC_TABLE_SQL = f"""WITH {_LATEST_METRIC.strip()}
SELECT r.run_id, r.experiment_name, r.status, {', '.join(_metric_col(k) for k in _METRIC_KEYS)}
FROM experiment_runs r LEFT JOIN latest l ON l.run_id = r.run_id
GROUP BY r.run_id, r.experiment_name, r.status"""

_PARAMS = """
params AS (
  SELECT run_id,
         max(value) FILTER (WHERE key = 'model_class') AS model_class,
         max(value) FILTER (WHERE key = 'model_type') AS model_type,
         TRY_CAST(TRY_CAST(max(value) FILTER (WHERE key = 'num_estimates') AS DECIMAL(38, 10)) AS BIGINT)
           AS num_estimates,
         TRY_CAST(max(value) FILTER (WHERE key = 'consent_threshold') AS DOUBLE) AS consent_threshold,
         TRY_CAST(max(value) FILTER (WHERE key = 'model_params.C') AS DOUBLE) AS c,
         max(value) FILTER (WHERE key = 'model_params.kernel') AS kernel
  FROM run_params GROUP BY run_id)"""

RUN_PARAMETER_TABLE_SQL = f"""WITH {_PARAMS.strip()}
SELECT r.run_id, p.model_class, p.model_type, p.num_estimates, p.consent_threshold, p.c, p.kernel
FROM experiment_runs r LEFT JOIN params p USING (run_id)"""

_CANDIDATES = f"""{_LATEST_METRIC.strip()},
cands AS (
  SELECT r.run_id, r.start_time, c.model_class, l.value AS val_logloss
  FROM experiment_runs r
  JOIN (SELECT run_id, max(value) AS model_class FROM run_params
        WHERE key = 'model_class' AND value IN ('logreg', 'svc') GROUP BY run_id) c USING (run_id)
  LEFT JOIN (SELECT run_id, value FROM latest WHERE key = 'val_logloss') l USING (run_id)
  WHERE r.experiment_name = 'bot-sweep' AND r.lifecycle_stage <> 'deleted'),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY model_class
    ORDER BY CASE WHEN val_logloss IS NULL OR isnan(val_logloss) THEN 1 ELSE 0 END,
             CASE WHEN val_logloss IS NULL OR isnan(val_logloss) THEN NULL ELSE val_logloss END,
             start_time DESC, run_id) AS rank
  FROM cands)"""

RANK_RUNS_SQL = f"""WITH {_CANDIDATES}
SELECT model_class, rank::BIGINT AS rank, run_id, val_logloss, start_time FROM ranked WHERE rank <= 20"""

LATEST_VERSIONS_SQL = """
SELECT name, max(version)::BIGINT AS latest_version,
       (max(version) FILTER (WHERE current_stage = 'Production'))::BIGINT AS production_version
FROM model_versions GROUP BY name"""

_CURRENT_ALIASES = """
current_aliases AS (
  SELECT a.name, a.alias, a.version::BIGINT AS version, a.set_at,
         EXISTS (SELECT 1 FROM model_versions v WHERE v.name = a.name AND v.version = a.version)
           AS version_exists
  FROM (SELECT name, alias, arg_max(version, (set_at, version)) AS version, max(set_at) AS set_at
        FROM model_aliases GROUP BY name, alias) a)"""

CURRENT_ALIASES_SQL = f"WITH {_CURRENT_ALIASES.strip()} SELECT * FROM current_aliases"

_RESOLVED = f"""{_CURRENT_ALIASES.strip()},
live AS (SELECT * FROM current_aliases WHERE version_exists),
lv AS ({LATEST_VERSIONS_SQL}),
resolved AS (
  SELECT lv.name,
         (SELECT version FROM live WHERE live.name = lv.name AND alias = 'champion') AS champion,
         (SELECT version FROM live WHERE live.name = lv.name AND alias = 'production') AS production,
         (SELECT version FROM live WHERE live.name = lv.name AND alias = 'challenger') AS challenger,
         lv.production_version, lv.latest_version
  FROM lv),
chosen AS (
  SELECT name, coalesce(champion, production, challenger, production_version, latest_version)::BIGINT AS version,
         CASE WHEN champion IS NOT NULL THEN 'champion' WHEN production IS NOT NULL THEN 'production'
              WHEN challenger IS NOT NULL THEN 'challenger' WHEN production_version IS NOT NULL THEN 'stage'
              ELSE 'latest' END AS chosen_by,
         champion, latest_version
  FROM resolved)"""

RESOLVE_VERSIONS_SQL = f"""WITH {_RESOLVED}
SELECT name, version, chosen_by, chosen_by <> 'champion' AS needs_champion FROM chosen"""

SERVING_MODEL_SQL = f"""WITH {_RESOLVED}
SELECT name, version, chosen_by FROM chosen
ORDER BY champion IS NOT NULL DESC,
         CASE WHEN champion IS NOT NULL THEN champion ELSE latest_version END DESC, name
LIMIT 1"""

RUN_DURATIONS_SQL = """
WITH runs AS (
  SELECT r.run_id,
         (epoch_us(r.end_time) - epoch_us(r.start_time)) / 1e6 AS d,
         (epoch_us(f.first_ts) - epoch_us(r.start_time)) / 1e6 AS f,
         p.model_type
  FROM experiment_runs r
  LEFT JOIN (SELECT run_id, max(value) AS model_type FROM run_params WHERE key = 'model_type' GROUP BY 1) p
    USING (run_id)
  LEFT JOIN (SELECT run_id, min(timestamp) AS first_ts FROM run_metrics GROUP BY 1) f USING (run_id)
  WHERE r.status = 'FINISHED' AND r.lifecycle_stage = 'active')
SELECT model_type, count(*)::BIGINT AS num_runs,
       min(d)::DOUBLE AS min_duration_s, quantile_cont(d, 0.5)::DOUBLE AS median_duration_s,
       max(d)::DOUBLE AS max_duration_s,
       min(f)::DOUBLE AS min_first_metric_s, quantile_cont(f, 0.5)::DOUBLE AS median_first_metric_s,
       max(f)::DOUBLE AS max_first_metric_s
FROM runs GROUP BY model_type"""

VERSION_LINEAGE_SQL = f"""WITH {_CURRENT_ALIASES.strip()}, {_LATEST_METRIC.strip()}, {_PARAMS.strip()},
versions AS (SELECT DISTINCT name, version, run_id, current_stage FROM model_versions),
pointing AS (SELECT name, version, list_sort(list(alias)) AS aliases FROM current_aliases GROUP BY 1, 2)
SELECT v.name, v.version::BIGINT AS version, v.run_id, v.current_stage,
       r.run_id IS NOT NULL AS run_found, r.run_name, r.status,
       p.num_estimates, p.consent_threshold, p.model_class,
       l.value AS val_logloss,
       coalesce(pt.aliases, []::VARCHAR[]) AS aliases
FROM versions v
LEFT JOIN experiment_runs r ON r.run_id = v.run_id
LEFT JOIN params p ON p.run_id = v.run_id
LEFT JOIN (SELECT run_id, value FROM latest WHERE key = 'val_logloss') l ON l.run_id = v.run_id
LEFT JOIN pointing pt ON pt.name = v.name AND pt.version = v.version"""

PROMOTIONS_SQL = f"""WITH {_CANDIDATES},
sizes AS (SELECT model_class, count(*) AS n FROM cands GROUP BY 1),
top2 AS (
  SELECT 'model-' || r.model_class AS name, r.model_class, r.rank, r.run_id, r.val_logloss
  FROM ranked r JOIN sizes s USING (model_class) WHERE r.rank <= 2 AND s.n >= 2),
picked AS (
  SELECT t.*, (SELECT max(version) FROM model_versions v WHERE v.name = t.name AND v.run_id = t.run_id)
           AS version
  FROM top2 t),
complete AS (SELECT model_class FROM picked GROUP BY 1 HAVING count(version) = 2)
SELECT name, CASE WHEN rank = 1 THEN 'champion' ELSE 'challenger' END AS alias,
       version::BIGINT AS version, run_id, val_logloss
FROM picked WHERE model_class IN (SELECT model_class FROM complete)"""
