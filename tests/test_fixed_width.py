import datetime

from pyspark.sql import functions as F

from fieldbook.functions.bands import band
from fieldbook.plans import weather

# One record as the station files deliver it, followed by a free-form tail.
SAMPLE = ("0088999999949101950123114005+42550-092400SAO  +026599999V02015859008850609649N012800599"
          "-00504-00785999999EQDN01 00000JPWTH")


def parse(spark, lines):
    df = spark.createDataFrame([(x, "30.txt") for x in lines], "line string, source_file string")
    return weather.parse_observations(df).collect()


def test_sample_record(spark):
    row = parse(spark, [SAMPLE])[0]
    assert row.WeatherStation == "999999"
    assert row.WBAN == "94910"
    assert row.ObservationDate == datetime.date(1950, 12, 31)
    assert row.ObservationHour == 1400
    assert row.Latitude == 42.55
    assert row.Longitude == -92.4
    assert row.Elevation == 265
    assert row.WindDirection == 158
    assert row.WDQualityCode == 5
    assert row.SkyCeilingHeight == 6096
    assert row.SCQualityCode == 4
    assert row.VisibilityDistance == 12800
    assert row.VDQualityCode == 9
    assert row.AirTemperature == -5.0
    assert row.ATQualityCode == 4
    assert row.DewPoint == -78.0
    assert row.DPQualityCode == 5
    assert row.AtmosphericPressure == 9999.9
    assert row.APQualityCode == 9


def test_short_empty_letters_and_impossible_dates(spark):
    # Deliberately damaged copies of the sample record, made up for the test.
    letters = SAMPLE[:63] + "X" + SAMPLE[64:]
    feb30 = SAMPLE[:15] + "19500230" + SAMPLE[23:]
    zeros = SAMPLE[:4] + "012345" + SAMPLE[10:]
    with_comma = SAMPLE + ",tail, with commas"
    rows = parse(spark, [SAMPLE[:30], "", letters, feb30, zeros, with_comma])
    short, empty, letter, bad_date, lead, comma = rows
    assert short.WeatherStation == "999999" and short.ObservationHour == 1400 and short.Latitude is None
    assert all(v is None for v in empty)
    assert letter.WDQualityCode is None and letter.WindDirection == 158
    assert bad_date.ObservationDate is None and bad_date.AirTemperature == -5.0
    assert lead.WeatherStation == "012345"
    assert comma == parse(spark, [SAMPLE])[0]


def test_bad_line_reasons(spark):
    # Cut and misdated copies of the sample record, made up for the test.
    feb30 = SAMPLE[:15] + "19500230" + SAMPLE[23:]
    df = spark.createDataFrame([(SAMPLE,), (SAMPLE[:104],), ("",), (feb30,)], "line string")
    reasons = [r[0] for r in df.select(weather.bad_line_reason()).collect()]
    assert reasons == [None, "short", "short", "bad_date"]


def test_delay_bands_edges(spark):
    delays = [-1, 0, 1, 59, 60, 119, 120, 360, 361, None]
    df = spark.createDataFrame([(d,) for d in delays], "delay int")
    labels = [r[0] for r in df.select(band(F.col("delay"))).collect()]
    assert labels == ["Early", "No Delays", "Tolerable Delays", "Tolerable Delays", "Short Delays",
                      "Short Delays", "Long Delays", "Long Delays", "Very Long Delays", "Early"]
