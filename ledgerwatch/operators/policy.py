"""Access policy: who may call which tool, and how often.

Grants and quotas are usually small. Spark broadcasts them when their size in bytes allows,
and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.common import normalized_role
from ledgerwatch.session import prepare
from ledgerwatch.sources.tables import read_table

# The four roles of the policy, in display order.
ROLES = ["support_agent", "finance_manager", "admin", "auditor"]
# Quota of a (role, tool) pair without an explicit rule.
DEFAULT_MAX_CALLS = 10
DEFAULT_WINDOW_SECONDS = 60


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: repeated deliveries of a request are exact copies."""
    return requests.dropDuplicates(["seq"])


def authorize(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Add ``role`` (normalized) and ``allowed``: the (role, tool) pair holds a grant."""
    granted = grants.select("role", "tool_name").distinct().withColumn("_g", F.lit(True))
    return (
        requests.withColumn("role", normalized_role("role"))
        .join(granted, ["role", "tool_name"], "left")
        .withColumn("allowed", F.col("_g").isNotNull())
        .drop("_g")
    )


def authorize_requests(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Each distinct request, allowed or ``ACCESS_DENIED``."""
    checked = authorize(distinct_requests(requests), grants)
    return checked.select(
        "seq",
        "role",
        "tool_name",
        "allowed",
        F.when(~F.col("allowed"), F.lit("ACCESS_DENIED")).alias("error_type"),
    )


def effective_rate_limits(grants: DataFrame, rules: DataFrame) -> DataFrame:
    """The quota of every (role, tool) pair in the grants or the rules; default 10 per 60 s."""
    explicit = rules.dropDuplicates(["role", "tool_name"])
    pairs = grants.select("role", "tool_name").unionByName(rules.select("role", "tool_name")).distinct()
    joined = pairs.join(explicit.withColumn("_e", F.lit(True)), ["role", "tool_name"], "left")
    return joined.select(
        "role",
        "tool_name",
        F.coalesce("max_calls", F.lit(DEFAULT_MAX_CALLS)).cast("int").alias("max_calls"),
        F.coalesce("window_seconds", F.lit(DEFAULT_WINDOW_SECONDS)).cast("int").alias("window_seconds"),
        F.col("_e").isNotNull().alias("explicit"),
    )


def quota_for(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach ``max_calls`` and ``window_seconds`` to rows keyed by (role, tool_name)."""
    explicit = rules.dropDuplicates(["role", "tool_name"])
    return keys.join(explicit, ["role", "tool_name"], "left").withColumns(
        {
            "max_calls": F.coalesce("max_calls", F.lit(DEFAULT_MAX_CALLS)).cast("int"),
            "window_seconds": F.coalesce("window_seconds", F.lit(DEFAULT_WINDOW_SECONDS)).cast("int"),
        }
    )


def permission_matrix(grants: DataFrame) -> DataFrame:
    """Every granted tool against the four roles: ``Allowed`` or ``Not allowed``."""
    tools = grants.select("tool_name").distinct()
    cells = tools.withColumn("role", F.explode(F.array(*[F.lit(r) for r in ROLES])))
    granted = grants.select("role", "tool_name").distinct().withColumn("_g", F.lit(True))
    return cells.join(granted, ["role", "tool_name"], "left").select(
        "tool_name",
        "role",
        F.when(F.col("_g").isNotNull(), "Allowed").otherwise("Not allowed").alias("access"),
    )


def role_entitlements(grants: DataFrame, rules: DataFrame) -> DataFrame:
    """Per role its sorted distinct tools and their number, plus the policy totals."""
    distinct = grants.select("role", "tool_name").distinct()
    per_role = distinct.groupBy("role").agg(F.sort_array(F.collect_list("tool_name")).alias("tools"))
    roles = distinct.select(F.count_distinct("role")).scalar()
    protected = distinct.select(F.count_distinct("tool_name")).scalar()
    limited = rules.select(F.count_distinct("role", "tool_name")).scalar()
    return per_role.select(
        "role",
        "tools",
        F.size("tools").alias("tool_count"),
        roles.cast("long").alias("roles"),
        protected.cast("long").alias("protected_tools"),
        limited.cast("long").alias("rate_limited"),
    )


# ---------------------------------------------------------------------------------------
# Jobs


def authorize_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return authorize_requests(read_table(spark, folder, "requests"), read_table(spark, folder, "role_grants"))


def effective_rate_limits_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return effective_rate_limits(read_table(spark, folder, "role_grants"), read_table(spark, folder, "rate_rules"))


def permission_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return permission_matrix(read_table(spark, folder, "role_grants"))


def role_entitlements_job(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return role_entitlements(read_table(spark, folder, "role_grants"), read_table(spark, folder, "rate_rules"))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)

_ROLE_SQL = "coalesce(lower(trim(role)), 'support_agent')"

AUTHORIZE_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, {_ROLE_SQL} AS role, tool_name FROM requests),
g AS (SELECT DISTINCT role, tool_name FROM role_grants)
SELECT r.seq, r.role, r.tool_name, g.role IS NOT NULL AS allowed,
       CASE WHEN g.role IS NULL THEN 'ACCESS_DENIED' END AS error_type
FROM r LEFT JOIN g ON r.role = g.role AND r.tool_name = g.tool_name
"""

EFFECTIVE_RATE_LIMITS_SQL = """
WITH p AS (SELECT role, tool_name FROM role_grants UNION SELECT role, tool_name FROM rate_rules),
e AS (SELECT DISTINCT role, tool_name, max_calls, window_seconds FROM rate_rules)
SELECT p.role, p.tool_name, CAST(coalesce(e.max_calls, 10) AS INTEGER) AS max_calls,
       CAST(coalesce(e.window_seconds, 60) AS INTEGER) AS window_seconds, e.role IS NOT NULL AS explicit
FROM p LEFT JOIN e ON p.role = e.role AND p.tool_name = e.tool_name
"""

PERMISSION_MATRIX_SQL = """
WITH t AS (SELECT DISTINCT tool_name FROM role_grants),
r AS (SELECT unnest(['support_agent', 'finance_manager', 'admin', 'auditor']) AS role),
g AS (SELECT DISTINCT role, tool_name FROM role_grants)
SELECT t.tool_name, r.role, CASE WHEN g.role IS NULL THEN 'Not allowed' ELSE 'Allowed' END AS access
FROM t, r LEFT JOIN g ON g.role = r.role AND g.tool_name = t.tool_name
"""

ROLE_ENTITLEMENTS_SQL = """
WITH g AS (SELECT DISTINCT role, tool_name FROM role_grants)
SELECT role, list_sort(list(tool_name)) AS tools, CAST(count(*) AS INTEGER) AS tool_count,
  (SELECT CAST(count(DISTINCT role) AS BIGINT) FROM g) AS roles,
  (SELECT CAST(count(DISTINCT tool_name) AS BIGINT) FROM g) AS protected_tools,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT role, tool_name FROM rate_rules)) AS rate_limited
FROM g GROUP BY role
"""
