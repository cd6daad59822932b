"""Fill missing measures from their equivalent columns in other units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, when

from stationflow.functions.compass import nearest_point, point_bearing
from stationflow.functions.numbers import null_if_implausible
from stationflow.model import COLUMN_TYPES, KM_PER_MILE, PLAUSIBLE_RANGES
from stationflow.operators.constraints import reasons


def fill_from_alternate_units(observations: DataFrame) -> DataFrame:
    """Fill null temperatures, wind speeds and wind directions from their alternate-unit columns.

    The service reports each measure in two units, and often only one is missing. Converted values
    are rounded to whole units. Existing values are never overwritten, and implausible source
    values are ignored. `filled` lists the columns that were filled.
    """

    def null_if_invalid(measure: str, value: Column) -> Column:
        return when(value.between(*PLAUSIBLE_RANGES[measure]), value)

    converted = {
        "temp_c": null_if_invalid("temp_c", (F.col("temp_f") - 32.0) / 1.8),
        "temp_f": null_if_implausible("temp_c") * 1.8 + 32,
        "windspeed_kmph": null_if_invalid(
            "windspeed_kmph", F.col("windspeed_mile") * KM_PER_MILE
        ),
        "windspeed_mile": null_if_implausible("windspeed_kmph") / KM_PER_MILE,
        "winddir_degree": point_bearing(F.col("winddir16point")),
    }
    fallbacks = {
        name: F.round(col).cast(COLUMN_TYPES[name]) for name, col in converted.items()
    }
    fallbacks["winddir16point"] = nearest_point(null_if_implausible("winddir_degree"))
    filled = reasons(
        {name: isnull(name) & col.isNotNull() for name, col in fallbacks.items()}
    )
    coalesced = {name: coalesce(name, col) for name, col in fallbacks.items()}
    return observations.withColumns({**coalesced, "filled": filled})
