"""The fixed-width cut against a plain-Python reading of the same rules on random lines."""

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldbook.plans import weather

NUMBER = re.compile(r"[+-]?[0-9]+")


def python_reading(line):
    out = []
    for f in weather.WEATHER_LAYOUT:
        if len(line) < f.end:
            out.append(None)
            continue
        raw = line[f.start - 1:f.end]
        if f.kind == "text":
            out.append(raw)
        elif f.kind == "date":
            value = None
            if re.fullmatch(r"[0-9]{8}", raw):
                try:
                    value = datetime.date(int(raw[:4]), int(raw[4:6]), int(raw[6:]))
                except ValueError:
                    value = None
            out.append(value)
        else:
            text = raw.strip(" ")
            number = int(text) if NUMBER.fullmatch(text) else None
            if number is None or f.kind == "int":
                out.append(number)
            elif f.kind == "float":
                out.append(float(number))
            else:
                out.append(number / f.divisor)
    return tuple(out)


# Random record-like lines: mostly digits, with signs, letters and spaces, of
# any length around the record size (made up for the test).
lines = st.lists(st.text(alphabet="0123456789+-AZ ", min_size=0, max_size=120), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=lines)
def test_cut_matches_python_reading(spark, batch):
    df = spark.createDataFrame([(x, "30.txt") for x in batch], "line string, source_file string")
    got = [tuple(r) for r in weather.parse_observations(df).collect()]
    assert got == [python_reading(x) for x in batch]
