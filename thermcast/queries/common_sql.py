"""SQL fragments shared by the DuckDB reference queries.

The reference queries define each result as directly as SQL allows and are not tuned for
performance. They share no logic with the Spark code, so they serve as an independent test oracle.
"""

from thermcast.queries.common import RUN_AT, TODAY

TODAY_SQL = f"DATE '{TODAY}'"
RUN_AT_SQL = f"TIMESTAMPTZ '{RUN_AT}'"

ACTIVE_NOTICES = """
SELECT * FROM outages
WHERE lower(rtrim(event_status, ' ')) = 'active' AND lower(rtrim(is_archived, ' ')) <> 'yes'
"""

RUN_DAY = r"""
CASE WHEN regexp_full_match(run_date, '\d{8}') THEN try_strptime(run_date, '%Y%m%d')::DATE END
"""


def to_utc(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def round_decimal(value: str, places: int) -> str:
    return f"round(({value})::DECIMAL(38, 9), {places})::DOUBLE"


def snap_to_zero(value: str, tolerance: float = 1e-9) -> str:
    return f"CASE WHEN abs({value}) <= {tolerance} THEN 0 ELSE {value} END"


def heating_degree_days(temperature: str) -> str:
    return (
        f"CASE WHEN {temperature} >= 15.5 - 1e-9 THEN 0 ELSE 15.5 - {temperature} END"
    )


def calendar_columns(date_expr: str) -> str:
    return f"""(isodow({date_expr}) - 1)::INT AS day_of_week, (isodow({date_expr}) >= 6)::INT AS is_weekend,
       month({date_expr})::INT AS month"""
