import copy

import pytest

from skyledger.airline import AIRLINE_MODEL
from skyledger.model import Model, ModelError
from skyledger.vault.queries import SALES_DECLARATION


def test_airline_model_has_8_hubs_8_links_and_27_satellites():
    prefixes = [name.partition("_")[0] for name in AIRLINE_MODEL.table_names]
    assert [prefixes.count(prefix) for prefix in ("hub", "link", "sat")] == [8, 8, 27]


@pytest.mark.parametrize(
    "spoil",
    [
        lambda orders: orders.pop("name"),
        lambda orders: orders.pop("key"),
        lambda orders: orders.update(hub=None),
        lambda orders: orders.update(name="customer"),
        lambda orders: orders.update(name="orders; DROP"),
        lambda orders: orders.update(key=["o_custkey"]),
        lambda orders: orders.update(attributes=["o_comment"]),
        lambda orders: orders.update(attributes=[None]),
        lambda orders: orders["columns"].update(o_totalprice="money"),
        lambda orders: orders["columns"].update(load_date="timestamp"),
        lambda orders: orders["links"][0].pop("name"),
        lambda orders: orders["links"][0].pop("parent"),
        lambda orders: orders["links"][0].pop("columns"),
        lambda orders: orders["links"][0].update(parent="supplier"),
        lambda orders: orders["links"][0].update(columns=["o_orderstatus"]),
    ],
)
def test_rejects_incomplete_or_inconsistent_model(spoil):
    declaration = copy.deepcopy(SALES_DECLARATION)
    spoil(declaration["entities"][1])
    with pytest.raises(ModelError):
        Model.from_dict(declaration)


def test_model_subset_prunes_columns_but_preserves_declared_schema():
    flights = AIRLINE_MODEL.only("sat_flights_status", "link_flights_aircrafts_data")[
        "flights"
    ]
    assert flights.kept_columns == flights.pick(
        ["flight_id", "status", "aircraft_code"]
    )
    assert flights.columns == AIRLINE_MODEL["flights"].columns
    with pytest.raises(ModelError):
        AIRLINE_MODEL.only("sat_flights_gate")
