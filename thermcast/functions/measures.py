"""Domain measures and forecast evaluation metrics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, explode, sqrt, when

from thermcast.settings import HDD_BASE_C

# Maps the actual and predicted columns to named aggregate metric columns.
Evaluator = Callable[[Column, Column], Mapping[str, Column]]

DANGER_CAPACITY_MCM = 100.0


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values within ``tolerance`` of zero with 0.0 to remove floating-point error."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def round_stable(value: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, pre-rounding to 9 so summation order cannot affect ties."""
    return F.round(F.round(value, 9), places)


def is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null, since stored tables must not contain them."""
    return when(is_finite(value), value)


def heating_degree_days(temperature: Column, base: float = HDD_BASE_C) -> Column:
    """Return ``base`` minus the daily mean temperature, floored at zero. Nulls propagate."""
    degrees_below_base = base - temperature
    return when(degrees_below_base <= 1e-9, 0.0).otherwise(degrees_below_base)


def outage_severity(capacity: Column) -> Column:
    """Classify total unavailable capacity as ``danger``, ``warning`` or ``normal``."""
    return (
        when(capacity > DANGER_CAPACITY_MCM, "danger")
        .when(capacity > 0, "warning")
        .otherwise("normal")
    )


def is_overfit(test_rmse: Column, train_rmse: Column) -> Column:
    """Return whether test RMSE exceeds training RMSE by more than half of the test RMSE."""
    return test_rmse - train_rmse > test_rmse * 0.5


def percentage_error(actual: Column, predicted: Column) -> Column:
    """Return the signed percentage error, dividing by 1 if ``actual`` is 0 so the row counts."""
    return 100 * (predicted - actual) / when(actual != 0, F.abs(actual)).otherwise(1.0)


def rmse(actual: Column, predicted: Column) -> Column:
    """Aggregate function: return the root mean squared error."""
    error = predicted - actual
    return sqrt(avg(error * error))


def mae(actual: Column, predicted: Column) -> Column:
    """Aggregate function: return the mean absolute error."""
    return avg(F.abs(predicted - actual))


def mape(actual: Column, predicted: Column) -> Column:
    """Aggregate function: return the mean absolute percentage error."""
    return avg(F.abs(percentage_error(actual, predicted)))


def regression_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return the default metrics: RMSE and MAE rounded to two decimals, and MAPE to one."""
    return {
        "rmse_mcm": round_stable(rmse(actual, predicted), 2),
        "mae_mcm": round_stable(mae(actual, predicted), 2),
        "mape_pct": round_stable(mape(actual, predicted), 1),
    }


def once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so filter pushdown cannot evaluate it twice."""
    return explode(array(value))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Return the columns of a mapping, each aliased to its key."""
    return [column.alias(name) for name, column in columns.items()]
