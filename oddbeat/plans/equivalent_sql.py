"""Reference implementations of the jobs in DuckDB SQL.

Each deterministic job has a ``<job>.sql`` file next to its module. The queries favour readability
over speed and share no code with the jobs; the tests compare the results of the two. They read
from views named after the input tables and from the ``CTES`` defined here.
"""

import re
from importlib.resources import files


def _latest_version_sql(name: str, stage: str = "%") -> str:
    return f"""
        FROM model_versions WHERE model_name = '{name}' AND stage ILIKE '{stage}'
        ORDER BY model_version DESC LIMIT 1"""


def _features_sql(readings: str) -> str:
    timestamp_pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{1,6}"
    return f"""
        SELECT * EXCLUDE (event_time) REPLACE (event_time AS timestamp),
               floor(epoch(event_time))::BIGINT AS epoch,
               coalesce(isfinite(signal_1) AND isfinite(signal_2) AND signal_3 IS NOT NULL
                        AND event_time IS NOT NULL, false) AS is_complete
        FROM (SELECT *, "timestamp" AS clock_text,
                     CASE WHEN regexp_full_match(clock_text, '{timestamp_pattern}')
                          THEN try_cast(clock_text AS TIMESTAMP) END AS event_time
              FROM {readings})"""


def _records_sql(lines: str) -> str:
    def extract_bigint(key: str) -> str:
        match_expr = f"regexp_extract(doc ->> '{key}', '^-?(0|[1-9][0-9]*)$')"
        return f"try_cast({match_expr} AS BIGINT)"

    def extract_finite_double(key: str) -> str:
        number_pattern = "^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?$"
        match_expr = f"regexp_extract(doc ->> '{key}', '{number_pattern}')"
        return f"if(isfinite(try_cast({match_expr} AS DOUBLE)), try_cast({match_expr} AS DOUBLE), NULL)"

    return _features_sql(f"""(
        SELECT *, doc IS NULL AS is_corrupt,
               if(json_type(doc, 'timestamp') = 'VARCHAR', doc ->> 'timestamp', NULL) AS timestamp,
               {extract_bigint("device_id")} AS device_id,
               {extract_finite_double("signal_1")} AS signal_1,
               {extract_finite_double("signal_2")} AS signal_2,
               try_cast(trunc({extract_finite_double("signal_3")}) AS INTEGER) AS signal_3,
               {extract_bigint("anomaly")} AS anomaly
        FROM (SELECT *,
                     if(json_type(try_cast(line_text AS JSON)) = 'OBJECT', line_text, NULL) AS doc
              FROM {lines} WHERE trim(line_text, ' ' || chr(9)) != ''))""")


def _model_inputs_sql(rows: str, key: str, models: str) -> str:
    """Build SQL for feature vectors in each model's signature order, keeping only finite vectors."""
    return f"""
        SELECT model_id, {key} AS row_key,
               list_transform(signature, lambda entry: CASE entry.name
                   WHEN 'signal_1' THEN signal_1 WHEN 'signal_2' THEN signal_2
                   WHEN 'signal_3' THEN signal_3 WHEN 'epoch' THEN epoch END) AS x
        FROM {rows}, {models}
        WHERE len(list_filter(x, lambda v: isfinite(v))) = len(x)"""


def _forest_scores_sql(inputs: str) -> str:
    return f"""
        WITH RECURSIVE
        inputs AS MATERIALIZED (SELECT *, row_number() OVER () AS input_no FROM ({inputs})),
        nodes AS MATERIALIZED (
            SELECT *, feature_no IS NULL OR cut IS NULL AS is_leaf,
                   CASE WHEN node_size <= 2 THEN node_size - 1
                        ELSE 2 * (ln(node_size - 1) + 0.5772156649015329)
                             - 2 * (node_size - 1) / node_size END AS c,
                   (length(bin(node_no)) - 1 + c) / max(c) OVER (PARTITION BY model_id) AS relative
            FROM forest_nodes WHERE model_id IN (SELECT model_id FROM inputs)),
        walk AS (
            SELECT input_no, model_id, tree_no, node_no, NULL::DOUBLE AS length
            FROM inputs JOIN nodes USING (model_id) WHERE node_no = 1
            UNION ALL
            SELECT input_no, walk.model_id, tree_no, 2 * node_no + (x[feature_no + 1] > cut)::INT,
                   if(is_leaf, relative, NULL)
            FROM walk JOIN nodes USING (model_id, tree_no, node_no) JOIN inputs USING (input_no))
        SELECT model_id, row_key, score
        FROM (SELECT input_no, pow(2, -avg(length::DECIMAL(18, 15))) AS score
              FROM walk GROUP BY ALL)
        JOIN inputs USING (input_no)"""


def _reconstructions_sql(inputs: str) -> str:
    return f"""
        WITH RECURSIVE forward AS (
            SELECT model_id, row_key, x, 0 AS layer_no, x AS output FROM ({inputs})
            UNION ALL
            SELECT model_id, row_key, x, layer_no + 1,
                   list_transform(weights, lambda w, j:
                       greatest(0, bias[j] + list_dot_product(w, output)))
            FROM forward JOIN dense_layers USING (model_id, layer_no))
        SELECT model_id, row_key, pow(list_distance(x, output), 2) / len(x) AS score,
               output AS reconstruction
        FROM forward ANTI JOIN dense_layers USING (model_id, layer_no) WHERE layer_no > 0"""


def _scored(rows: str, key: str, models: str) -> str:
    inputs = _model_inputs_sql(rows, key, models)
    return f"""
        SELECT r.*, model_name, model_version, run_id, threshold, score,
               (CASE WHEN score > threshold THEN -1 WHEN score <= threshold THEN 1 END)::DOUBLE
                   AS prediction
        FROM {rows} AS r CROSS JOIN {models} AS m
        LEFT JOIN (({_forest_scores_sql(inputs)}) UNION ALL BY NAME ({_reconstructions_sql(inputs)})) AS s
               ON s.model_id = m.model_id AND s.row_key = r.{key}"""


def _windows_sql(points: str) -> str:
    return f"""
        SELECT series_id, pos, measured_at AS start_time, last(measured_at) OVER ten AS end_time,
               list(value) OVER ten AS window_values, pos + 10 = series_length AS is_last
        FROM {points}
        WINDOW ten AS (PARTITION BY series_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
        QUALIFY pos + 10 <= series_length"""


def _points_sql(order_by: str) -> str:
    return f"""
        SELECT series_id, measured_at, value,
               row_number() OVER (PARTITION BY series_id ORDER BY {order_by}) - 1 AS pos,
               count(*) OVER (PARTITION BY series_id) AS series_length
        FROM series_points
        WHERE series_id IS NOT NULL AND measured_at IS NOT NULL AND isfinite(value)"""


def _losses_sql(windows: str, model: str) -> str:
    inputs = f"""
        SELECT model_id, [series_id, pos] AS row_key, window_values AS x FROM {windows}, {model}"""
    return f"""
        SELECT w.*, reconstruction, score AS loss, score > threshold AS above_stored,
               coalesce(score > avg(score) OVER () + 2 * stddev_samp(score) OVER (), false)
                   AS above_spread
        FROM {windows} AS w JOIN ({_reconstructions_sql(inputs)}) ON row_key = [series_id, pos]
                            JOIN {model} USING (model_id)"""


def _hourly_anomalies_sql(scored: str) -> str:
    return f"""
        SELECT device_id, date_trunc('hour', timestamp) AS hour,
               count(DISTINCT timestamp) AS anomaly_count,
               min(timestamp) AS first_time, max(timestamp) AS last_time
        FROM {scored} WHERE prediction = -1 AND timestamp IS NOT NULL
        GROUP BY ALL HAVING anomaly_count > 2"""


# Listed in dependency order: a CTE may only reference CTEs defined above it.
CTES = {
    "production_forest": _latest_version_sql("reading_forest", "Production"),
    "staging_forest": _latest_version_sql("reading_forest", "Staging"),
    "production_autoencoder": _latest_version_sql("window_autoencoder", "Production"),
    "newest_autoencoder": _latest_version_sql("window_autoencoder"),
    "reading_models": """
        FROM model_versions
        WHERE list_has_all(['signal_1', 'signal_2', 'signal_3', 'epoch'],
                           list_transform(signature, lambda entry: entry.name))""",
    "landed_files": """
        SELECT source_file, landed_at,
               row_number() OVER (ORDER BY landed_at, source_file) AS file_no,
               file_no <= ceil(count(*) OVER () / 2) AS in_first_half
        FROM (SELECT DISTINCT source_file, landed_at FROM landing_lines)""",
    "landed_records": _records_sql("landing_lines"),
    "rescued_fields": """
        SELECT line_id, field, if(field IN known, 'misfit', 'unknown') AS reason, raw_value
        FROM (SELECT *, unnest(json_keys(doc)) AS field, unnest(doc ->> '$.*') AS raw_value,
                     ['timestamp', 'device_id', 'signal_1', 'signal_2', 'signal_3', 'anomaly']
                         AS known
              FROM landed_records)
        WHERE raw_value IS NOT NULL AND CASE field
            WHEN 'timestamp' THEN clock_text IS NULL WHEN 'device_id' THEN device_id IS NULL
            WHEN 'signal_1' THEN signal_1 IS NULL WHEN 'signal_2' THEN signal_2 IS NULL
            WHEN 'signal_3' THEN signal_3 IS NULL WHEN 'anomaly' THEN anomaly IS NULL ELSE true END
        UNION ALL
        SELECT line_id, '_corrupt_record', 'corrupt', line_text
        FROM landed_records WHERE is_corrupt""",
    "offered_values": """
        SELECT line_id, field, raw_value,
               if(lower(field) IN ('firmware', 'battery'), field, lower(field)) AS target,
               try_cast(regexp_extract(raw_value, '^-?(0|[1-9][0-9]*)$') AS BIGINT) AS whole,
               regexp_extract(raw_value, '^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][-+]?[0-9]+)?$') AS n,
               try_cast(n AS DOUBLE) AS number, try_cast(trunc(number) AS INTEGER) AS steps
        FROM rescued_fields""",
    "taken_values": """
        SELECT o.* FROM offered_values AS o JOIN landed_records USING (line_id)
        WHERE CASE target WHEN 'device_id' THEN device_id IS NULL AND whole IS NOT NULL
                          WHEN 'signal_1' THEN signal_1 IS NULL AND isfinite(number)
                          WHEN 'signal_2' THEN signal_2 IS NULL AND isfinite(number)
                          WHEN 'signal_3' THEN signal_3 IS NULL AND steps IS NOT NULL
                          WHEN 'battery' THEN isfinite(number) WHEN 'firmware' THEN true END
        QUALIFY field = min(field) OVER (PARTITION BY line_id, target)""",
    "recovered_records": """
        SELECT line_id, max(epoch) AS epoch,
               max(if(target = 'device_id', whole, r.device_id)) AS device_id,
               max(if(target = 'signal_1', number, r.signal_1)) AS signal_1,
               max(if(target = 'signal_2', number, r.signal_2)) AS signal_2,
               max(if(target = 'signal_3', steps, r.signal_3)) AS signal_3,
               max(raw_value) FILTER (target = 'firmware') AS firmware,
               max(number) FILTER (target = 'battery') AS battery
        FROM landed_records AS r LEFT JOIN taken_values USING (line_id) GROUP BY line_id""",
    "recovered_scored": _scored("recovered_records", "line_id", "production_forest"),
    "landed_scored": _scored("landed_records", "line_id", "production_forest"),
    "landed_scored_by_staging": _scored("landed_records", "line_id", "staging_forest"),
    "landed_hourly": _hourly_anomalies_sql("landed_scored"),
    "first_half_hourly": _hourly_anomalies_sql(
        "(FROM landed_scored JOIN landed_files USING (source_file) WHERE in_first_half)"
    ),
    "bus_records": _records_sql(
        """(SELECT DISTINCT shard || ':' || sequence_no AS message_id, shard, sequence_no,
                   enqueued_at, try(decode(body)) AS line_text FROM bus_messages)"""
    ),
    "bus_scored": _scored("bus_records", "message_id", "production_forest"),
    "bus_hourly": _hourly_anomalies_sql("bus_scored"),
    "raw_features": _features_sql(
        """(SELECT *, calories_burnt AS signal_1, miles_walked AS signal_2, num_steps AS signal_3
            FROM raw_readings)"""
    ),
    "raw_scored": _scored("raw_features", "reading_id", "production_forest"),
    "labelled_features": _features_sql("labelled_readings"),
    "labelled_scored": _scored("labelled_features", "reading_id", "production_forest"),
    "labelled_scored_by_staging": _scored(
        "labelled_features", "reading_id", "staging_forest"
    ),
    "labelled_scored_by_all": _scored(
        "labelled_features", "reading_id", "reading_models"
    ),
    "placed_points": _points_sql("measured_at, value"),
    "spiked_points": """
        SELECT * REPLACE (value + spike AS value)
        FROM (SELECT *, (CASE pos WHEN 50 THEN 6 WHEN 150 THEN 7 WHEN 250 THEN 8 ELSE 0 END)::DOUBLE
                        AS spike FROM placed_points)""",
    "series_windows": f"FROM ({_windows_sql('placed_points')}) WHERE NOT is_last",
    "spiked_windows": f"FROM ({_windows_sql('spiked_points')}) WHERE NOT is_last",
    "latest_windows": "FROM series_windows QUALIFY pos = max(pos) OVER (PARTITION BY series_id)",
    "arrival_windows": _windows_sql(
        f"({_points_sql('received_at, measured_at, value')})"
    ),
    "window_losses": _losses_sql("series_windows", "production_autoencoder"),
    "spiked_losses": _losses_sql("spiked_windows", "production_autoencoder"),
    "latest_losses": _losses_sql("latest_windows", "newest_autoencoder"),
    "arrival_losses": _losses_sql("arrival_windows", "production_autoencoder"),
}


def load_job_statements() -> dict[str, str]:
    """Return the contents of each job's SQL file, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for folder in files(__package__).iterdir()
        if folder.is_dir()
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }


def resolve_required_ctes(statement: str) -> list[str]:
    """Return the CTEs a statement references, directly or transitively, in dependency order."""
    required = []
    for name in reversed(CTES):
        if any(
            re.search(rf"\b{name}\b", sql)
            for sql in [statement, *map(CTES.get, required)]
        ):
            required.insert(0, name)
    return required


def equivalent_sql() -> dict[str, str]:
    """Return each job's SQL statement with its required CTEs prepended."""

    def prepend_ctes(statement: str) -> str:
        ctes = ",\n".join(
            f"{name} AS ({CTES[name]})" for name in resolve_required_ctes(statement)
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement

    return {
        job: prepend_ctes(statement) for job, statement in load_job_statements().items()
    }
