"""Generated lines: the Spark parser and the plain-Python reading agree on every one."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.sources.lines import parse_event_lines
from shoplens.sources.tables import EVENT_LINES_SCHEMA
from tests import brute_force as bf

# Made-up field values for the test, valid and invalid alike.
TIMES = st.sampled_from(
    ["2025-09-01 00:00:00 UTC", "2025-09-30 23:59:59 UTC", "2025-02-29 10:00:00 UTC", "2025-09-01T00:00:00Z",
     "2025-9-1 00:00:00 UTC", "not-a-time", "2025-09-01 00:00:00", " 2025-09-01 00:00:00 UTC", ""]
)
INTEGERS = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.sampled_from(["", "1.5", "12a", "-", "+7", " 7", "5e8", "007"]),
)
PRICES = st.one_of(
    st.decimals(min_value=-(10**17), max_value=10**17, places=3, allow_nan=False, allow_infinity=False).map(str),
    st.sampled_from(["", "free", "N/A", "1,299.00", "  ", ".5", "5.", "-0.005", "12.3.4", "1e3"]),
)
TEXT = st.text(alphabet=string.ascii_letters + ' ,.-ō"', max_size=12)


def quoted(value: str) -> str:
    """A field as a CSV writer spells it: quoted, inner quotes doubled, when it needs it."""
    if "," in value or '"' in value:
        return '"' + value.replace('"', '""') + '"'
    return value


FIELD_SETS = st.tuples(TIMES, TEXT, INTEGERS, INTEGERS, TEXT, TEXT, PRICES, INTEGERS, TEXT)


@st.composite
def lines(draw):
    fields = list(draw(FIELD_SETS))
    cut = draw(st.sampled_from([9, 9, 9, 9, 3, 10]))
    if cut > 9:
        fields.append(draw(TEXT))
    return ",".join(quoted(f) for f in fields[:cut])


@settings(max_examples=8, deadline=None)
@given(st.lists(lines(), min_size=50, max_size=200))
def test_generated_lines(spark, generated):
    records = [("gen.csv", i + 1, line) for i, line in enumerate(generated)]
    frame = spark.createDataFrame(records, EVENT_LINES_SCHEMA)
    for mode in ("strict", "report", "permissive"):
        got = {(r[0], r[1]): tuple(r[2:]) for r in parse_event_lines(frame, mode=mode).collect()}
        want = {}
        for file_name, line_no, line in records:
            if bf.is_content(line):
                parsed = bf.parse(line, mode)
                if parsed is not None:
                    want[(file_name, line_no)] = tuple(parsed.values())
        assert got == want, mode
