"""File layouts of the two trip services and the shared staged columns.

A layout lists the columns of a monthly trip file in file order.  Each column
has a *kind* used when validating raw CSV text (``integer`` for IDs, codes and
counts, ``decimal`` for amounts and distance, ``timestamp`` for the two trip
times, ``text`` for the flag) and the Spark type it has in a raw table.
"""

from __future__ import annotations

from dataclasses import dataclass

INTEGER, DECIMAL, TIMESTAMP, TEXT = "integer", "decimal", "timestamp", "text"


@dataclass(frozen=True)
class Column:
    name: str
    kind: str
    raw_type: str  # type in the raw table as loaded by the monthly load
    comment: str


@dataclass(frozen=True)
class Layout:
    service: str  # "yellow" or "green"
    columns: tuple[Column, ...]
    pickup: str
    dropoff: str

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def width(self) -> int:
        return len(self.columns)

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def service_type(self) -> str:
        """The label the star schema uses for the service: 'Yellow' or 'Green'."""
        return self.service.capitalize()


def _c(name: str, kind: str, raw_type: str, comment: str) -> Column:
    return Column(name, kind, raw_type, comment)


_VENDOR = "Which data vendor supplied this trip record, as a code"
_RATE = "Tariff that priced the trip, as a code; 99 stands for an unknown one"
_FLAG = "Y if the trip was uploaded later because the car was offline, otherwise N"
_PU = "Taxi zone where the ride started (LocationID of the zone lookup)"
_DO = "Taxi zone where the ride ended (LocationID of the zone lookup)"
_PAX = "How many people rode along"
_DIST = "Miles driven with the customer on board"
_PAY = "Payment method, as a code of the payment lookup"
_FARE = "Price of the ride itself in dollars, before surcharges, taxes and tips"
_EXTRA = "Rush-hour, overnight and similar add-ons in dollars"
_MTA = "Public transport tax in dollars"
_TIP = "Gratuity in dollars, known for card payments only"
_TOLLS = "Bridge and tunnel charges in dollars"
_IMPR = "Flat fee per ride for taxi improvements, in dollars"
_TOTAL = "Everything billed for the ride in dollars, cash gratuities aside"
_CONG = "Fee in dollars for driving in the congested part of the city"

YELLOW = Layout(
    service="yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    columns=(
        _c("VendorID", INTEGER, "string", _VENDOR),
        _c("tpep_pickup_datetime", TIMESTAMP, "timestamp_ntz", "Local time at which the ride started"),
        _c("tpep_dropoff_datetime", TIMESTAMP, "timestamp_ntz", "Local time at which the ride ended"),
        _c("passenger_count", INTEGER, "int", _PAX),
        _c("trip_distance", DECIMAL, "double", _DIST),
        _c("RatecodeID", INTEGER, "string", _RATE),
        _c("store_and_fwd_flag", TEXT, "string", _FLAG),
        _c("PULocationID", INTEGER, "string", _PU),
        _c("DOLocationID", INTEGER, "string", _DO),
        _c("payment_type", INTEGER, "int", _PAY),
        _c("fare_amount", DECIMAL, "double", _FARE),
        _c("extra", DECIMAL, "double", _EXTRA),
        _c("mta_tax", DECIMAL, "double", _MTA),
        _c("tip_amount", DECIMAL, "double", _TIP),
        _c("tolls_amount", DECIMAL, "double", _TOLLS),
        _c("improvement_surcharge", DECIMAL, "double", _IMPR),
        _c("total_amount", DECIMAL, "double", _TOTAL),
        _c("congestion_surcharge", DECIMAL, "double", _CONG),
    ),
)

GREEN = Layout(
    service="green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    columns=(
        _c("VendorID", INTEGER, "string", _VENDOR),
        _c("lpep_pickup_datetime", TIMESTAMP, "timestamp_ntz", "Local time at which the ride started"),
        _c("lpep_dropoff_datetime", TIMESTAMP, "timestamp_ntz", "Local time at which the ride ended"),
        _c("store_and_fwd_flag", TEXT, "string", _FLAG),
        _c("RatecodeID", INTEGER, "string", _RATE),
        _c("PULocationID", INTEGER, "string", _PU),
        _c("DOLocationID", INTEGER, "string", _DO),
        _c("passenger_count", INTEGER, "int", _PAX),
        _c("trip_distance", DECIMAL, "double", _DIST),
        _c("fare_amount", DECIMAL, "double", _FARE),
        _c("extra", DECIMAL, "double", _EXTRA),
        _c("mta_tax", DECIMAL, "double", _MTA),
        _c("tip_amount", DECIMAL, "double", _TIP),
        _c("tolls_amount", DECIMAL, "double", _TOLLS),
        _c("ehail_fee", DECIMAL, "double", "Booking fee in dollars for rides ordered by app"),
        _c("improvement_surcharge", DECIMAL, "double", _IMPR),
        _c("total_amount", DECIMAL, "double", _TOTAL),
        _c("payment_type", INTEGER, "int", _PAY),
        _c("trip_type", INTEGER, "int", "How the ride came about: 1 hailed on the street, 2 ordered ahead"),
        _c("congestion_surcharge", DECIMAL, "double", _CONG),
    ),
)

LAYOUTS = {"yellow": YELLOW, "green": GREEN}


def layout(service: str) -> Layout:
    try:
        return LAYOUTS[service.lower()]
    except KeyError:
        raise ValueError(f"unknown service {service!r}; expected yellow or green") from None


# Money columns shared by both services from staging on, in staged order.
AMOUNTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
]

# Decimal type of distances and amounts from staging on.
STAGED_DECIMAL = "decimal(18,4)"

# Decimal type of distances and amounts in the cloud-style (partitioned) load.
CLOUD_DECIMAL = "decimal(38,9)"

STAGED_COLUMNS = [
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *AMOUNTS,
    "payment_type",
    "payment_type_description",
]

INT_TRIPS_COLUMNS = ["trip_id", "vendorid", "service_type", *STAGED_COLUMNS[1:]]

FCT_TRIPS_COLUMNS = [
    "trip_id",
    "vendorid",
    "service_type",
    "ratecodeid",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "trip_duration_minutes",
    *AMOUNTS,
    "payment_type",
    "payment_type_description",
]
