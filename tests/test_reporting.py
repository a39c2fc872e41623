import pytest

from formshred.plans import reporting as rp
from tests.helpers import duck, sort_key, spark_rows
from tests.plain_views import plain_view

VIEWS = {**rp.REPORTING_SPECS, "person_details_scoped": rp.PERSON_DETAILS_SCOPED, "entity_pivot": rp.LOCATION_EXAMPLE}


@pytest.mark.parametrize("name", VIEWS)
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_view_matches_plain_python(spark, request, where, name):
    base = request.getfixturevalue(where)
    expected = sorted(plain_view(duck(base), VIEWS[name]), key=sort_key)
    found = getattr(rp, name)(spark, base)
    assert found.columns == VIEWS[name].output_columns
    assert expected and spark_rows(found) == expected
