"""Column roles of a raw table and the airline on-time preset.

A :class:`TableSpec` names every role a column can play in the delay model:
columns that leak the outcome, the target, status and identifier columns,
numeric predictors and categorical columns.  Operators take a spec (or plain
column lists) rather than hard-coding names, so the same jobs run on any table
that fits the layout.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """Roles of the columns of one raw, all-string table."""

    required: tuple[str, ...]
    leakage: tuple[str, ...]
    target: str
    status: tuple[str, ...]
    keep_flag: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    features: tuple[str, ...]
    label: str = "label"

    @property
    def null_checked(self) -> tuple[str, ...]:
        """Columns whose real null drops a row during preparation.

        These are the required columns left after the leakage and status
        columns are removed, in header order.
        """
        gone = set(self.leakage) | set(self.status)
        return tuple(c for c in self.required if c not in gone)

    @property
    def prepared(self) -> tuple[str, ...]:
        """Integer columns of the prepared table, in header order, target renamed."""
        keep = set(self.numeric) | {self.target}
        return tuple(self.label if c == self.target else c
                     for c in self.required if c in keep)

    @property
    def predictors(self) -> tuple[str, ...]:
        """Prepared columns other than the label, in position order."""
        return tuple(c for c in self.prepared if c != self.label)

    @property
    def model_columns(self) -> tuple[str, ...]:
        """The chosen features followed by the label."""
        return self.features + (self.label,)


# The 29 columns of the classic airline on-time CSV header, in header order.
FLIGHT_COLUMNS = (
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay",
    "SecurityDelay", "LateAircraftDelay",
)

# Columns known only after the flight has landed; they would leak the target.
FLIGHT_LEAKAGE = (
    "ArrTime", "ActualElapsedTime", "AirTime", "TaxiIn", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay",
    "LateAircraftDelay",
)

# Status and identifier columns, removed after the cancelled filter.
FLIGHT_STATUS = ("Cancelled", "CancellationCode", "UniqueCarrier", "TailNum", "FlightNum")

# Numeric predictors, in header order.
FLIGHT_NUMERIC = (
    "Year", "DayofMonth", "DepTime", "CRSDepTime", "CRSArrTime",
    "CRSElapsedTime", "DepDelay", "Distance", "TaxiOut",
)

# Categorical columns, dropped after the null check unless encoded.
FLIGHT_CATEGORICAL = ("Origin", "Dest", "DayOfWeek", "Month")

# The four predictors the delay models use, in model order.
FLIGHT_FEATURES = ("DepTime", "DepDelay", "CRSArrTime", "CRSDepTime")

FLIGHTS = TableSpec(
    required=FLIGHT_COLUMNS,
    leakage=FLIGHT_LEAKAGE,
    target="ArrDelay",
    status=FLIGHT_STATUS,
    keep_flag="Cancelled",
    numeric=FLIGHT_NUMERIC,
    categorical=FLIGHT_CATEGORICAL,
    features=FLIGHT_FEATURES,
)

# Columns whose text is read as an integer somewhere in the flight jobs: the
# nine numeric predictors, the target and the cancelled flag, in header order.
FLIGHT_INT_TEXT = tuple(c for c in FLIGHT_COLUMNS
                        if c in set(FLIGHT_NUMERIC) | {"ArrDelay", "Cancelled"})
