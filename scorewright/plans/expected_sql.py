"""Expected results as SQL (DuckDB dialect): what each query returns.

The tables are views named after their files (``raw_transactions``,
``score_requests``, ``cluster_centers``, ``feature_scales``, ``woe_values``,
``score_weights``). Each constant is a complete query; tests run them over
the same tables and compare with the Spark jobs. Timestamps are returned as
UTC wall-clock values without a zone.
"""

from __future__ import annotations

_TS_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"

# Event time parsed to an instant: ISO 8601 shape checked first, zoneless text is UTC.
_PARSED_TIME = rf"""CASE WHEN regexp_full_match(transaction_start_time, '{_TS_PATTERN}')
    THEN try_cast(CASE WHEN regexp_matches(transaction_start_time, '(Z|[+-]\d{{2}}:\d{{2}})$')
                       THEN transaction_start_time ELSE transaction_start_time || 'Z' END AS TIMESTAMPTZ)
    END"""

_FEED_COLUMNS = (
    "row_seq, transaction_id, batch_id, account_id, subscription_id, customer_id, currency_code, "
    "country_code, provider_id, product_id, product_category, channel_id"
)

PARSED = f"""parsed AS (
  SELECT *, {_PARSED_TIME} AS event_ts,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt
  FROM raw_transactions
)"""

CLEAN = f"""{PARSED},
clean AS (
  SELECT {_FEED_COLUMNS}, amt AS amount, abs(amt) AS value, event_ts,
         epoch_us(event_ts) AS us, pricing_strategy, fraud_result, loaded_at
  FROM parsed
  WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL AND amt IS NOT NULL
)"""

_UTC = "AT TIME ZONE 'UTC'"

CLEAN_TRANSACTIONS = f"""WITH {CLEAN}
SELECT {_FEED_COLUMNS}, amount, value, event_ts {_UTC} AS transaction_start_time,
       pricing_strategy, fraud_result, loaded_at {_UTC} AS loaded_at
FROM clean"""

CLEANING_LOSS_BY_DAY = f"""WITH {PARSED},
o AS (
  SELECT CAST(loaded_at {_UTC} AS DATE) AS d,
         CASE WHEN customer_id IS NULL THEN 'missing_customer'
              WHEN transaction_start_time IS NULL THEN 'null_time'
              WHEN event_ts IS NULL THEN 'unparseable_time'
              WHEN amt IS NULL THEN 'missing_amount' END AS reason
  FROM parsed
)
SELECT d AS landed_date, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS kept,
       count(*) FILTER (WHERE reason = 'missing_customer') AS dropped_missing_customer,
       count(*) FILTER (WHERE reason = 'null_time') AS dropped_null_time,
       count(*) FILTER (WHERE reason = 'unparseable_time') AS dropped_unparseable_time,
       count(*) FILTER (WHERE reason = 'missing_amount') AS dropped_missing_amount
FROM o GROUP BY d"""

PARSE_TIMESTAMPS = f"""WITH {PARSED}
SELECT row_seq, event_ts {_UTC} AS event_time,
       CASE WHEN transaction_start_time IS NULL THEN 'null'
            WHEN event_ts IS NULL THEN 'unparseable' ELSE 'ok' END AS status
FROM parsed"""

SNAPSHOT_DATE = f"""WITH {CLEAN}
SELECT make_timestamp(max(us) + 86400000000) AS snapshot_time FROM clean"""

_ROLLUP = """rollup AS (
  SELECT customer_id,
         max(us) AS latest_us,
         count(*) AS frequency,
         sum(value) AS monetary,
         sum(amount) AS total_amount,
         avg(amount) AS average_amount,
         coalesce(stddev_samp(amount), 0.0) AS std_amount,
         arg_max(row_seq, row_seq) AS kept_seq
  FROM clean GROUP BY customer_id
)"""

_KEPT = f"""{_ROLLUP},
kept AS (
  SELECT c.*, r.latest_us, r.frequency, r.monetary, r.total_amount, r.average_amount, r.std_amount
  FROM clean c JOIN rollup r ON c.customer_id = r.customer_id AND c.row_seq = r.kept_seq
)"""

CUSTOMER_RFM = f"""WITH {CLEAN}, {_ROLLUP},
snap AS (SELECT max(us) + 86400000000 AS s FROM clean)
SELECT customer_id, CAST(fdiv(s - latest_us, 86400000000) AS BIGINT) AS recency,
       frequency, monetary
FROM rollup, snap"""

CUSTOMER_AMOUNT_STATS = f"""WITH {CLEAN}, {_ROLLUP}
SELECT customer_id, total_amount, average_amount, frequency AS transaction_count, std_amount
FROM rollup"""

LAST_ROW_PER_CUSTOMER = f"""WITH {CLEAN}, {_KEPT}
SELECT {_FEED_COLUMNS}, amount, value, event_ts {_UTC} AS transaction_start_time,
       pricing_strategy, fraud_result, loaded_at {_UTC} AS loaded_at
FROM kept"""

_TIME_PARTS = """CAST(hour(event_ts {utc}) AS INTEGER) AS transaction_hour,
       CAST(day(event_ts {utc}) AS INTEGER) AS transaction_day,
       CAST(month(event_ts {utc}) AS INTEGER) AS transaction_month,
       CAST(year(event_ts {utc}) AS INTEGER) AS transaction_year""".format(utc=_UTC)

TIME_FEATURES = f"""WITH {CLEAN}
SELECT row_seq, {_TIME_PARTS} FROM clean"""

LAST_VS_LATEST_MISMATCH = f"""WITH {CLEAN}, {_KEPT}
SELECT customer_id, row_seq AS kept_row_seq, event_ts {_UTC} AS kept_time,
       make_timestamp(latest_us) AS latest_time,
       CAST(fdiv(latest_us - us, 1000000) AS BIGINT) AS lag_seconds
FROM kept WHERE us < latest_us"""

ATTACH_CUSTOMER_STATS = f"""WITH {CLEAN}, {_ROLLUP}
SELECT c.row_seq, c.customer_id, {_TIME_PARTS.replace('event_ts', 'c.event_ts')},
       r.total_amount, r.average_amount, r.frequency AS transaction_count, r.std_amount
FROM clean c JOIN rollup r USING (customer_id)"""

_RFM = f"""{_ROLLUP},
snap AS (SELECT max(us) + 86400000000 AS s FROM clean),
rfm AS (
  SELECT customer_id, CAST(fdiv(s - latest_us, 86400000000) AS BIGINT) AS recency,
         frequency, monetary
  FROM rollup, snap
)"""


def _z(col: str, stats: str) -> str:
    return (
        f"({col} - {stats}.m_{col}) / CASE WHEN {stats}.s_{col} = 0 THEN 1 ELSE {stats}.s_{col} END"
    )


STANDARDIZE_RFM = f"""WITH {CLEAN}, {_RFM},
st AS (SELECT avg(recency) AS m_recency, stddev_pop(recency) AS s_recency,
              avg(frequency) AS m_frequency, stddev_pop(frequency) AS s_frequency,
              avg(monetary) AS m_monetary, stddev_pop(monetary) AS s_monetary FROM rfm)
SELECT customer_id, {_z('recency', 'st')} AS recency_z, {_z('frequency', 'st')} AS frequency_z,
       {_z('monetary', 'st')} AS monetary_z
FROM rfm, st"""

_CATEGORIES = """cats AS (
  SELECT customer_id, 'product_id' AS feature, product_id AS category, NULL::BIGINT AS num FROM kept
  UNION ALL SELECT customer_id, 'product_category', product_category, NULL::BIGINT FROM kept
  UNION ALL SELECT customer_id, 'channel_id', CAST(channel_id AS VARCHAR), channel_id FROM kept
  UNION ALL SELECT customer_id, 'provider_id', CAST(provider_id AS VARCHAR), provider_id FROM kept
  UNION ALL SELECT customer_id, 'pricing_strategy', CAST(pricing_strategy AS VARCHAR), pricing_strategy FROM kept
)"""

CATEGORY_CODES = f"""WITH {CLEAN}, {_KEPT}, {_CATEGORIES},
d AS (SELECT DISTINCT feature, category, num FROM cats WHERE category IS NOT NULL)
SELECT feature, category,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY num NULLS LAST, category COLLATE "C") - 1 AS INTEGER) AS code
FROM d"""

_MATRIX_INPUTS = f"""mi AS (
  SELECT customer_id, amount, value,
         CAST(hour(event_ts {_UTC}) AS DOUBLE) AS transaction_hour,
         CAST(day(event_ts {_UTC}) AS DOUBLE) AS transaction_day,
         CAST(month(event_ts {_UTC}) AS DOUBLE) AS transaction_month,
         total_amount, average_amount, CAST(frequency AS DOUBLE) AS transaction_count, std_amount
  FROM kept
)"""

_SCALED = [
    "amount",
    "value",
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "total_amount",
    "average_amount",
    "transaction_count",
    "std_amount",
]

STANDARDIZE_FEATURES = f"""WITH {CLEAN}, {_KEPT}, {_MATRIX_INPUTS},
st AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}' for c in _SCALED)} FROM mi)
SELECT customer_id, {', '.join(f'{_z(c, "st")} AS {c}' for c in _SCALED)}
FROM mi, st"""

# RFM from the frozen snapshot, standardized with the frozen rfm scales, nearest frozen centre.
_SEGMENTS_ONLY = """fsnap AS (SELECT epoch_us(max(snapshot_time)) AS s FROM cluster_centers),
rs AS (SELECT feature, mean, std FROM feature_scales WHERE scope = 'rfm'),
frfm AS (
  SELECT customer_id, CAST(fdiv(s - latest_us, 86400000000) AS BIGINT) AS recency, frequency, monetary
  FROM rollup, fsnap
),
fz AS (
  SELECT f.*, (recency - r.mean) / r.std AS recency_z,
         (frequency - fr.mean) / fr.std AS frequency_z,
         (monetary - m.mean) / m.std AS monetary_z
  FROM frfm f, (SELECT * FROM rs WHERE feature = 'recency') r,
       (SELECT * FROM rs WHERE feature = 'frequency') fr, (SELECT * FROM rs WHERE feature = 'monetary') m
),
dist AS (
  SELECT fz.customer_id, c.cluster_id, c.is_high_risk,
         row_number() OVER (PARTITION BY fz.customer_id ORDER BY
           (fz.recency_z - c.recency_z) ^ 2 + (fz.frequency_z - c.frequency_z) ^ 2
           + (fz.monetary_z - c.monetary_z) ^ 2, c.cluster_id) AS rk
  FROM fz, cluster_centers c
),
seg AS (
  SELECT fz.*, d.cluster_id, d.is_high_risk FROM fz JOIN dist d ON fz.customer_id = d.customer_id AND d.rk = 1
)"""

_FROZEN_SEGMENTS = f"{_ROLLUP},\n{_SEGMENTS_ONLY}"

ASSIGN_CLUSTER = f"""WITH {CLEAN}, {_FROZEN_SEGMENTS}
SELECT customer_id, recency, frequency, monetary, recency_z, frequency_z, monetary_z,
       CAST(cluster_id AS INTEGER) AS cluster_id
FROM seg"""

PROXY_RISK_LABEL = f"""WITH {CLEAN}, {_FROZEN_SEGMENTS}
SELECT c.row_seq, c.customer_id, CAST(s.is_high_risk AS INTEGER) AS is_high_risk
FROM clean c JOIN seg s USING (customer_id)"""

CLUSTER_PROFILE = f"""WITH {CLEAN}, {_FROZEN_SEGMENTS}
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, count(*) AS customers,
       avg(recency) AS mean_recency, avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
FROM seg GROUP BY cluster_id"""

HIGH_RISK_CLUSTER = f"""WITH {CLEAN}, {_FROZEN_SEGMENTS},
prof AS (SELECT cluster_id, avg(recency) AS mean_recency FROM seg GROUP BY cluster_id)
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, mean_recency
FROM prof ORDER BY mean_recency DESC, cluster_id LIMIT 1"""

_WOE = f"""{_KEPT}, {_SEGMENTS_ONLY}, {_CATEGORIES},
labelled AS (SELECT cats.feature, cats.category, seg.is_high_risk AS y
             FROM cats JOIN seg USING (customer_id)),
counts AS (
  SELECT feature, category, sum(y) AS events, count(*) - sum(y) AS non_events
  FROM labelled GROUP BY feature, category
),
tot AS (SELECT feature, sum(events) AS e_tot, sum(non_events) AS n_tot FROM counts GROUP BY feature),
woe AS (
  SELECT c.feature, c.category, CAST(c.events AS BIGINT) AS events, CAST(c.non_events AS BIGINT) AS non_events,
         t.e_tot, t.n_tot,
         ln(((c.events + CASE WHEN c.events = 0 OR c.non_events = 0 THEN 0.5 ELSE 0 END) / t.e_tot)
            / ((c.non_events + CASE WHEN c.events = 0 OR c.non_events = 0 THEN 0.5 ELSE 0 END) / t.n_tot)) AS woe
  FROM counts c JOIN tot t USING (feature)
)"""

WOE_TABLE = f"""WITH {CLEAN}, {_WOE}
SELECT feature, category, events, non_events, woe FROM woe"""

INFORMATION_VALUE = f"""WITH {CLEAN}, {_WOE}
SELECT feature, sum((events / e_tot - non_events / n_tot) * woe) AS iv, count(*) AS categories
FROM woe GROUP BY feature"""

_WOE_LOOKUP = """wv AS (SELECT DISTINCT feature, category, woe FROM woe_values),
enc AS (
  SELECT k.customer_id,
    coalesce((SELECT max(woe) FROM wv WHERE wv.feature = 'product_id' AND wv.category IS NOT DISTINCT FROM k.product_id), 0.0) AS product_id,
    coalesce((SELECT max(woe) FROM wv WHERE wv.feature = 'product_category' AND wv.category IS NOT DISTINCT FROM k.product_category), 0.0) AS product_category,
    coalesce((SELECT max(woe) FROM wv WHERE wv.feature = 'channel_id' AND wv.category IS NOT DISTINCT FROM CAST(k.channel_id AS VARCHAR)), 0.0) AS channel_id,
    coalesce((SELECT max(woe) FROM wv WHERE wv.feature = 'provider_id' AND wv.category IS NOT DISTINCT FROM CAST(k.provider_id AS VARCHAR)), 0.0) AS provider_id,
    coalesce((SELECT max(woe) FROM wv WHERE wv.feature = 'pricing_strategy' AND wv.category IS NOT DISTINCT FROM CAST(k.pricing_strategy AS VARCHAR)), 0.0) AS pricing_strategy
  FROM kept k
)"""

WOE_ENCODE = f"""WITH {CLEAN}, {_KEPT}, {_WOE_LOOKUP}
SELECT customer_id, product_id, product_category, channel_id, provider_id, pricing_strategy FROM enc"""


def _frozen_z(col: str) -> str:
    return f"(mi.{col} - (SELECT mean FROM ms WHERE feature = '{col}')) / (SELECT std FROM ms WHERE feature = '{col}') AS {col}"


_FEATURES = f"""{_KEPT}, {_SEGMENTS_ONLY}, {_WOE_LOOKUP}, {_MATRIX_INPUTS},
ms AS (SELECT feature, mean, std FROM feature_scales WHERE scope = 'matrix'),
feat AS (
  SELECT enc.customer_id, enc.product_id, enc.product_category, enc.channel_id, enc.provider_id,
         enc.pricing_strategy, {', '.join(_frozen_z(c) for c in _SCALED)},
         CAST(k.country_code AS DOUBLE) AS country_code, CAST(k.fraud_result AS DOUBLE) AS fraud_result,
         CAST(year(k.event_ts {_UTC}) AS DOUBLE) AS transaction_year,
         CAST(seg.cluster_id AS INTEGER) AS cluster_id, CAST(seg.is_high_risk AS INTEGER) AS is_high_risk
  FROM enc JOIN kept k USING (customer_id) JOIN mi USING (customer_id) JOIN seg USING (customer_id)
)"""

_MODEL_FEATURES = [
    "product_id",
    "product_category",
    "channel_id",
    "provider_id",
    "pricing_strategy",
    *_SCALED,
    "country_code",
    "fraud_result",
    "transaction_year",
]

APPLY_FEATURE_STATE = f"""WITH {CLEAN}, {_FEATURES}
SELECT customer_id, {', '.join(_MODEL_FEATURES)}, cluster_id, is_high_risk FROM feat"""

_LINEAR = " + ".join(
    [f"(SELECT weight FROM score_weights WHERE feature = 'intercept')"]
    + [f"(SELECT weight FROM score_weights WHERE feature = '{f}') * {f}" for f in _MODEL_FEATURES]
)

_SCORED = f"""{_FEATURES},
prob AS (SELECT customer_id, cluster_id, is_high_risk, 1 / (1 + exp(-({_LINEAR}))) AS p FROM feat),
scored AS (
  SELECT customer_id, cluster_id, is_high_risk, p AS risk_probability,
         CASE WHEN p IS NULL THEN NULL ELSE CAST(greatest(300, least(850, floor(850 - 550 * p))) AS INTEGER) END AS credit_score,
         CASE WHEN p IS NULL THEN NULL WHEN p > 0.6 THEN 'High Risk' WHEN p > 0.3 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_category
  FROM prob
)"""

SCORE_CUSTOMERS = f"""WITH {CLEAN}, {_SCORED}
SELECT customer_id, risk_probability, credit_score, risk_category FROM scored"""

PREDICT_RISK = f"""WITH {CLEAN}, {_SCORED}
SELECT customer_id, risk_probability,
       CASE WHEN risk_probability IS NULL THEN NULL WHEN risk_probability > 0.5 THEN 1 ELSE 0 END AS prediction
FROM scored"""

CLASSIFICATION_METRICS = f"""WITH {CLEAN}, {_SCORED},
e AS (SELECT CASE WHEN risk_probability > 0.5 THEN 1 ELSE 0 END AS yhat, is_high_risk AS y
      FROM scored WHERE risk_probability IS NOT NULL),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE yhat = y) AS ok,
             count(*) FILTER (WHERE yhat = 1 AND y = 1) AS tp,
             count(*) FILTER (WHERE yhat = 1) AS pp, count(*) FILTER (WHERE y = 1) AS ap FROM e),
r AS (SELECT n, ok, CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS pr,
             CASE WHEN ap = 0 THEN 0.0 ELSE tp / ap END AS rc FROM c)
SELECT n AS customers, CASE WHEN n = 0 THEN 0.0 ELSE ok / n END AS accuracy, pr AS precision, rc AS recall,
       CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1_score
FROM r"""

ROC_AUC = f"""WITH {CLEAN}, {_SCORED},
e AS (SELECT risk_probability AS p, is_high_risk AS y FROM scored WHERE risk_probability IS NOT NULL),
ranked AS (SELECT y, avg(rn) OVER (PARTITION BY p) AS r FROM (SELECT p, y, row_number() OVER (ORDER BY p) AS rn FROM e)),
s AS (SELECT sum(r) FILTER (WHERE y = 1) AS rpos, count(*) FILTER (WHERE y = 1) AS np,
             count(*) FILTER (WHERE y = 0) AS nn FROM ranked)
SELECT CASE WHEN np = 0 OR nn = 0 THEN NULL ELSE (rpos - np * (np + 1) / 2.0) / (np * nn) END AS roc_auc,
       np AS positives, nn AS negatives
FROM s"""

RISK_BAND_SUMMARY = f"""WITH {CLEAN}, {_SCORED}
SELECT risk_category, count(*) AS customers, avg(risk_probability) AS mean_probability,
       min(credit_score) AS min_score, max(credit_score) AS max_score
FROM scored GROUP BY risk_category"""

CLUSTER_RISK_CROSSTAB = f"""WITH {CLEAN}, {_SCORED}
SELECT cluster_id, risk_category, max(is_high_risk) AS is_high_risk, count(*) AS customers
FROM scored GROUP BY cluster_id, risk_category"""

_RAW_COLUMNS = [
    ("row_seq", "bigint", False),
    ("transaction_id", "string", False),
    ("batch_id", "string", False),
    ("account_id", "string", False),
    ("subscription_id", "string", False),
    ("customer_id", "string", False),
    ("currency_code", "string", False),
    ("country_code", "int", False),
    ("provider_id", "int", False),
    ("product_id", "string", False),
    ("product_category", "string", False),
    ("channel_id", "int", False),
    ("amount", "double", True),
    ("value", "double", True),
    ("transaction_start_time", "string", False),
    ("pricing_strategy", "int", False),
    ("fraud_result", "int", False),
    ("loaded_at", "timestamp", False),
]


def _present(col: str, is_double: bool) -> str:
    return f"{col} IS NOT NULL AND NOT isnan({col})" if is_double else f"{col} IS NOT NULL"


TABLE_OVERVIEW = "\nUNION ALL\n".join(
    f"""SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type,
       count(*) FILTER (WHERE {_present(c, d)}) AS non_missing, count(*) AS total_rows,
       count(DISTINCT customer_id) AS distinct_customers FROM raw_transactions"""
    for i, (c, t, d) in enumerate(_RAW_COLUMNS)
)

MISSING_VALUES = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE NOT ({_present(c, d)})) AS missing,
       100.0 * count(*) FILTER (WHERE NOT ({_present(c, d)})) / count(*) AS percent FROM raw_transactions"""
    for c, _, d in _RAW_COLUMNS
) + "\n) WHERE missing > 0"

_SUMMARY_COLUMNS = ["amount", "value", "country_code", "pricing_strategy"]

NUMERIC_SUMMARY = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(x) AS n, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max
FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS x FROM raw_transactions)"""
    for c in _SUMMARY_COLUMNS
)


def _histogram(values_sql: str) -> str:
    return f"""WITH v AS ({values_sql}),
ext AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
w AS (SELECT lo, hi, (hi - lo) / 50 AS width FROM ext),
b0 AS (SELECT x, lo, width, least(49, greatest(0, CAST(floor((x - lo) / width) AS INTEGER))) AS b FROM v, w),
b1 AS (SELECT CASE WHEN x < lo + b * width THEN b - 1
                   WHEN b < 49 AND x >= lo + (b + 1) * width THEN b + 1 ELSE b END AS bin FROM b0),
cnt AS (SELECT bin, count(*) AS rows FROM b1 GROUP BY bin),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(50))
SELECT grid.bin, lo + grid.bin * width AS lower, lo + (grid.bin + 1) * width AS upper,
       coalesce(cnt.rows, 0) AS rows
FROM grid CROSS JOIN w LEFT JOIN cnt ON grid.bin = cnt.bin"""


_ABS_VALUES = "SELECT abs(value) AS x FROM raw_transactions WHERE value IS NOT NULL AND NOT isnan(value)"
_LOG_VALUES = (
    "SELECT ln(1 + abs(value)) AS x FROM raw_transactions "
    "WHERE value IS NOT NULL AND NOT isnan(value) AND abs(value) > 0"
)

VALUE_HISTOGRAM = _histogram(_ABS_VALUES)
LOG_VALUE_HISTOGRAM = _histogram(_LOG_VALUES)


def _density(name: str, values_sql: str) -> str:
    return f"""SELECT '{name}' AS variable, g.point, st.lo + g.point * st.step AS x,
       CASE WHEN st.n < 2 OR st.s = 0 THEN NULL
            ELSE sum(exp(-0.5 * ((st.lo + g.point * st.step - v.x) / st.h) ^ 2)) / (st.n * st.h * sqrt(2 * pi())) END AS density
FROM (SELECT CAST(range AS INTEGER) AS point FROM range(200)) g,
     (SELECT count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, (max(x) - min(x)) / 199 AS step,
             stddev_samp(x) * pow(count(*), -0.2) AS h FROM ({values_sql})) st,
     ({values_sql}) v
GROUP BY g.point, st.lo, st.step, st.n, st.s, st.h"""


VALUE_DENSITY = _density("value", _ABS_VALUES) + "\nUNION ALL\n" + _density("log_value", _LOG_VALUES)

VALUE_BOX_STATS = """WITH v AS (SELECT value AS x FROM raw_transactions WHERE value IS NOT NULL AND NOT isnan(value)),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT n, q1, median, q3, (SELECT min(x) FROM v WHERE x >= lf) AS lower_whisker,
       (SELECT max(x) FROM v WHERE x <= hf) AS upper_whisker,
       (SELECT count(*) FROM v WHERE x < lf OR x > hf) AS outliers
FROM f"""

_COUNT_COLUMNS = [
    "currency_code",
    "country_code",
    "provider_id",
    "product_id",
    "product_category",
    "channel_id",
    "pricing_strategy",
    "fraud_result",
]
_TOP_COLUMNS = ["currency_code", "provider_id", "product_id", "product_category", "channel_id", "fraud_result"]


def _category_counts(cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS category, count(*) AS rows "
        f"FROM raw_transactions WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in cols
    )


CATEGORY_COUNTS = _category_counts(_COUNT_COLUMNS)

CATEGORY_CARDINALITY = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM raw_transactions"
    for c in _TOP_COLUMNS
)

TOP_CATEGORIES = f"""WITH c AS ({_category_counts(_TOP_COLUMNS)}),
r AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, category COLLATE "C") AS INTEGER) AS rank,
             category, rows FROM c)
SELECT column_name, rank, category, rows FROM r WHERE rank <= 10"""

_VOLUME_BASE = f"""WITH {PARSED},
t AS (SELECT event_ts {_UTC} AS ts FROM parsed WHERE event_ts IS NOT NULL)"""

DAILY_VOLUME = f"""{_VOLUME_BASE}
SELECT CAST(ts AS DATE) AS event_date, count(*) AS transactions FROM t GROUP BY 1"""

HOURLY_VOLUME = f"""{_VOLUME_BASE}
SELECT CAST(hour(ts) AS INTEGER) AS transaction_hour, count(*) AS transactions FROM t GROUP BY 1"""

WEEKDAY_VOLUME = f"""{_VOLUME_BASE},
c AS (SELECT isodow(ts) AS d, count(*) AS n FROM t GROUP BY 1),
days AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                               (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(day_number, day_name))
SELECT CAST(day_number AS INTEGER) AS day_number, day_name, coalesce(n, 0) AS transactions
FROM days LEFT JOIN c ON days.day_number = c.d"""

_CORR_VARS = ["amount", "value", "country_code", "pricing_strategy", "transaction_hour", "fraud_result"]

_CORR_BASE = f"""{PARSED},
vars AS (
  SELECT CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         CAST(country_code AS DOUBLE) AS country_code, CAST(pricing_strategy AS DOUBLE) AS pricing_strategy,
         CAST(hour(event_ts {_UTC}) AS DOUBLE) AS transaction_hour, CAST(fraud_result AS DOUBLE) AS fraud_result
  FROM parsed
),
pairs AS ({' UNION ALL '.join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({a}, {b}) AS n, regr_sxy({a}, {b}) AS sxy, "
    f"regr_syy({a}, {b}) AS saa, regr_sxx({a}, {b}) AS sbb FROM vars"
    for a in _CORR_VARS for b in _CORR_VARS)}),
matrix AS (
  SELECT col_a, col_b,
         CASE WHEN n < 2 OR saa <= 0 OR sbb <= 0 THEN NULL
              WHEN col_a = col_b THEN 1.0
              ELSE greatest(-1.0, least(1.0, sxy / sqrt(saa * sbb))) END AS r
  FROM pairs
)"""

CORRELATION_MATRIX = f"""WITH {_CORR_BASE}
SELECT col_a, col_b, r FROM matrix"""

TOP_CORRELATIONS = f"""WITH {_CORR_BASE},
r AS (SELECT CAST(row_number() OVER (ORDER BY r DESC, col_a, col_b) AS INTEGER) AS rank, col_a, col_b, r
      FROM matrix WHERE col_a < col_b AND r IS NOT NULL)
SELECT rank, col_a, col_b, r FROM r WHERE rank <= 10"""

PREVIEW_ROWS = """SELECT row_seq, transaction_id, batch_id, account_id, subscription_id, customer_id, currency_code,
       country_code, provider_id, product_id, product_category, channel_id, amount, value,
       transaction_start_time, pricing_strategy, fraud_result, loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM raw_transactions ORDER BY row_seq LIMIT 5"""

CALENDAR_LABELS = f"""WITH {PARSED}
SELECT row_seq, dayname(event_ts {_UTC}) AS day_name, CAST(event_ts {_UTC} AS DATE) AS event_date
FROM parsed WHERE event_ts IS NOT NULL"""

LOG_VALUE = """SELECT row_seq,
       CASE WHEN value IS NOT NULL AND NOT isnan(value) AND abs(value) > 0 THEN ln(1 + abs(value)) END AS log_value
FROM raw_transactions"""

# Request elements: (JSON field, feed column, JSON kind).
_REQUEST_FIELDS = [
    ("TransactionId", "transaction_id", "string"),
    ("BatchId", "batch_id", "string"),
    ("AccountId", "account_id", "string"),
    ("SubscriptionId", "subscription_id", "string"),
    ("CustomerId", "customer_id", "string"),
    ("CurrencyCode", "currency_code", "string"),
    ("CountryCode", "country_code", "integer"),
    ("ProviderId", "provider_id", "integer"),
    ("ProductId", "product_id", "string"),
    ("ProductCategory", "product_category", "string"),
    ("ChannelId", "channel_id", "integer"),
    ("Amount", "amount", "number"),
    ("Value", "value", "number"),
    ("TransactionStartTime", "transaction_start_time", "string"),
    ("PricingStrategy", "pricing_strategy", "integer"),
    ("FraudResult", "fraud_result", "integer"),
]


def _type_ok(field: str, kind: str) -> str:
    t = f"json_type(el, '$.{field}')"
    if kind == "string":
        return f"{t} = 'VARCHAR'"
    if kind == "integer":
        return (
            f"({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(el, '$.{field}') AS BIGINT) "
            f"BETWEEN -2147483648 AND 2147483647)"
        )
    return f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


_ELEMENT_TIME = _PARSED_TIME.replace("transaction_start_time", "json_extract_string(el, '$.TransactionStartTime')")

_CHECKED = f"""d AS (
  SELECT request_id, min(received_at) AS received_at, any_value(body) AS body
  FROM score_requests GROUP BY request_id
),
p AS (
  SELECT request_id, received_at, body, json_valid(body) AS ok_json,
         CASE WHEN json_valid(body) AND json_type(body, '$.transactions') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.transactions') AS BIGINT) END AS n
  FROM d
),
idx AS (SELECT request_id, unnest(range(n)) AS i FROM p WHERE n > 0),
el AS (
  SELECT idx.request_id, CAST(idx.i AS INTEGER) AS position,
         json_extract(p.body, '$.transactions[' || idx.i || ']') AS el
  FROM idx JOIN p USING (request_id)
),
codes AS (
  SELECT request_id, position, el,
         CASE WHEN {' OR '.join(f"json_type(el, '$.{f}') IS NULL" for f, _, _ in _REQUEST_FIELDS)} THEN 4
              WHEN {' OR '.join(f"json_type(el, '$.{f}') = 'NULL'" for f, _, _ in _REQUEST_FIELDS)} THEN 5
              WHEN NOT ({' AND '.join(_type_ok(f, k) for f, _, k in _REQUEST_FIELDS)}) THEN 6
              WHEN ({_ELEMENT_TIME}) IS NULL THEN 7
              ELSE 99 END AS code
  FROM el
),
worst AS (SELECT request_id, min(code) AS code FROM codes GROUP BY request_id),
checked AS (
  SELECT p.request_id, p.received_at,
         CASE WHEN NOT p.ok_json THEN 1 WHEN p.n IS NULL THEN 2 WHEN p.n = 0 THEN 3 ELSE w.code END AS code,
         CAST(p.n AS INTEGER) AS n_transactions
  FROM p LEFT JOIN worst w USING (request_id)
)"""

_REASON = """CASE code WHEN 1 THEN 'malformed_json' WHEN 2 THEN 'no_transactions' WHEN 3 THEN 'empty_transactions'
        WHEN 4 THEN 'missing_field' WHEN 5 THEN 'null_field' WHEN 6 THEN 'bad_type' WHEN 7 THEN 'bad_time' END"""

VALIDATE_REQUESTS = f"""WITH {_CHECKED}
SELECT request_id, received_at {_UTC} AS received_at, code = 99 AS valid,
       {_REASON} AS reason, n_transactions
FROM checked"""

REQUEST_REJECTION_SUMMARY = f"""WITH {_CHECKED}
SELECT CAST(received_at {_UTC} AS DATE) AS received_date,
       CASE WHEN code = 99 THEN 'valid' ELSE {_REASON} END AS outcome,
       count(*) AS requests, CAST(sum(coalesce(n_transactions, 0)) AS BIGINT) AS transactions
FROM checked GROUP BY 1, 2"""


def _typed(field: str, column: str, kind: str) -> str:
    if column == "transaction_start_time":
        return f"({_ELEMENT_TIME}) AS event_ts"
    if kind == "string":
        return f"json_extract_string(el, '$.{field}') AS {column}"
    if kind == "integer":
        return f"CAST(json_extract(el, '$.{field}') AS INTEGER) AS {column}"
    return f"CAST(json_extract(el, '$.{field}') AS DOUBLE) AS {column}"


_FLAT = f"""{_CHECKED},
flat AS (
  SELECT c.request_id, c.position, {', '.join(_typed(f, col, k) for f, col, k in _REQUEST_FIELDS)}
  FROM codes c JOIN checked k USING (request_id) WHERE k.code = 99
)"""

FLATTEN_REQUESTS = f"""WITH {_FLAT}
SELECT request_id, position, {', '.join(col if col != 'transaction_start_time' else f'event_ts {_UTC} AS transaction_start_time' for _, col, _ in _REQUEST_FIELDS)}
FROM flat"""

# Per (request, customer) groups reuse the customer feature SQL through a joint key.
_REQUEST_CLEAN = f"""{_FLAT},
clean AS (
  SELECT position AS row_seq, transaction_id, batch_id, account_id, subscription_id,
         request_id || chr(31) || customer_id AS customer_id, currency_code, country_code, provider_id,
         product_id, product_category, channel_id, amount, abs(amount) AS value, event_ts,
         epoch_us(event_ts) AS us, pricing_strategy, fraud_result, NULL::TIMESTAMPTZ AS loaded_at
  FROM flat
)"""

SCORE_REQUESTS_BATCH = f"""WITH {_REQUEST_CLEAN}, {_SCORED}
SELECT split_part(customer_id, chr(31), 1) AS request_id, split_part(customer_id, chr(31), 2) AS customer_id,
       risk_probability, credit_score, risk_category
FROM scored"""

LATEST_REQUEST_SCORES = f"""WITH {_REQUEST_CLEAN}, {_SCORED},
s AS (
  SELECT split_part(scored.customer_id, chr(31), 1) AS request_id,
         split_part(scored.customer_id, chr(31), 2) AS customer_id,
         risk_probability, credit_score, risk_category
  FROM scored
),
a AS (SELECT s.*, k.received_at FROM s JOIN checked k USING (request_id))
SELECT customer_id, arg_max(request_id, (received_at, request_id)) AS request_id,
       arg_max(received_at, (received_at, request_id)) {_UTC} AS received_at,
       arg_max(risk_probability, (received_at, request_id)) AS risk_probability,
       arg_max(credit_score, (received_at, request_id)) AS credit_score,
       arg_max(risk_category, (received_at, request_id)) AS risk_category
FROM a GROUP BY customer_id"""

SCORE_REQUEST_STREAM = SCORE_REQUESTS_BATCH

STREAMING_CUSTOMER_RFM = CUSTOMER_RFM
STREAMING_DAILY_VOLUME = DAILY_VOLUME

BY_QUERY = {
    "clean_transactions": CLEAN_TRANSACTIONS,
    "parse_timestamps": PARSE_TIMESTAMPS,
    "cleaning_loss_by_day": CLEANING_LOSS_BY_DAY,
    "snapshot_date": SNAPSHOT_DATE,
    "customer_rfm": CUSTOMER_RFM,
    "customer_amount_stats": CUSTOMER_AMOUNT_STATS,
    "last_row_per_customer": LAST_ROW_PER_CUSTOMER,
    "time_features": TIME_FEATURES,
    "last_vs_latest_mismatch": LAST_VS_LATEST_MISMATCH,
    "attach_customer_stats": ATTACH_CUSTOMER_STATS,
    "standardize_rfm": STANDARDIZE_RFM,
    "category_codes": CATEGORY_CODES,
    "standardize_features": STANDARDIZE_FEATURES,
    "assign_cluster": ASSIGN_CLUSTER,
    "proxy_risk_label": PROXY_RISK_LABEL,
    "cluster_profile": CLUSTER_PROFILE,
    "high_risk_cluster": HIGH_RISK_CLUSTER,
    "woe_table": WOE_TABLE,
    "information_value": INFORMATION_VALUE,
    "woe_encode": WOE_ENCODE,
    "apply_feature_state": APPLY_FEATURE_STATE,
    "score_customers": SCORE_CUSTOMERS,
    "predict_risk": PREDICT_RISK,
    "classification_metrics": CLASSIFICATION_METRICS,
    "roc_auc": ROC_AUC,
    "risk_band_summary": RISK_BAND_SUMMARY,
    "cluster_risk_crosstab": CLUSTER_RISK_CROSSTAB,
    "table_overview": TABLE_OVERVIEW,
    "missing_values": MISSING_VALUES,
    "numeric_summary": NUMERIC_SUMMARY,
    "value_histogram": VALUE_HISTOGRAM,
    "log_value_histogram": LOG_VALUE_HISTOGRAM,
    "value_density": VALUE_DENSITY,
    "value_box_stats": VALUE_BOX_STATS,
    "category_counts": CATEGORY_COUNTS,
    "category_cardinality": CATEGORY_CARDINALITY,
    "top_categories": TOP_CATEGORIES,
    "daily_volume": DAILY_VOLUME,
    "hourly_volume": HOURLY_VOLUME,
    "weekday_volume": WEEKDAY_VOLUME,
    "correlation_matrix": CORRELATION_MATRIX,
    "top_correlations": TOP_CORRELATIONS,
    "preview_rows": PREVIEW_ROWS,
    "calendar_labels": CALENDAR_LABELS,
    "log_value": LOG_VALUE,
    "validate_requests": VALIDATE_REQUESTS,
    "request_rejection_summary": REQUEST_REJECTION_SUMMARY,
    "flatten_requests": FLATTEN_REQUESTS,
    "score_requests_batch": SCORE_REQUESTS_BATCH,
    "latest_request_scores": LATEST_REQUEST_SCORES,
    "score_request_stream": SCORE_REQUEST_STREAM,
    "streaming_customer_rfm": STREAMING_CUSTOMER_RFM,
    "streaming_daily_volume": STREAMING_DAILY_VOLUME,
}
