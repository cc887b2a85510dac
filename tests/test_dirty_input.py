"""Loosely headed, dirty sale files through reading, cleaning and the panel."""

import os

import pytest
from pyspark.sql import functions as F

from dairycast.functions.parsing import parse_dayfirst_date, parse_quantity, parse_stales
from dairycast.operators import cleaning, panel
from dairycast.sources.sales_files import MissingColumnsError, normalize_header, read_sales_csv

# Made-up sale lines: headers in mixed styles, one bad date, missing codes, junk numbers.
DIRTY_CSV = """ date ,ITEM_CODE,route_code,Customer Code,sales_quantity,STALES QUANTITY
01-02-2022,I1,R1,CU1,10,2
01-02-2022,I1,R2,CU1,5,9
15-02-2022,I1,,CU1,7,
03-03-2022,I2,R1,CU2,4.5,abc
31-02-2022,I1,R1,CU1,8,0
04-03-2022,,R1,CU1,8,0
04-03-2022,I1,R3,NA,8,0
05-03-2022,I1,R1,CU1,x,1
06-03-2022,I2,R1,CU2,-3,0
07-03-2022,I2,R1,CU2,6,-1
"""


def _write(tmp, text, name="sales.csv"):
    path = os.path.join(tmp, name)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_header_normalisation():
    assert normalize_header(" item_code ") == "Item Code"
    assert normalize_header("ITEM CODE") == "Item Code"
    assert normalize_header("ItemCode") == "Itemcode"


def test_clean_rows_and_summary(spark, scratch):
    raw = read_sales_csv(spark, _write(scratch, DIRTY_CSV))
    clean = cleaning.clean_sales(raw)
    nets = sorted(r.net_qty for r in clean.collect())
    assert nets == sorted([8.0, 0.0, 7.0, 4.5, 0.0, 7.0])
    s = panel.eda_summary(clean).first()
    assert str(s.date_min) == "2022-02-01" and str(s.date_max) == "2022-03-07"
    assert (s.n_rows, s.n_customers, s.n_items, s.n_routes) == (6, 2, 2, 2)
    assert (s.total_sales_qty, s.total_stales_qty, s.total_net_qty) == (29.5, 10.0, 26.5)
    rate = panel.stale_totals(clean).first().stale_rate
    assert rate == pytest.approx(10 / 29.5)


def test_panel(spark, scratch):
    raw = read_sales_csv(spark, _write(scratch, DIRTY_CSV))
    rows = panel.monthly_demand(cleaning.clean_sales(raw)).collect()
    got = {(r.customer_code, r.item_code, str(r.ds)): r.y for r in rows}
    assert got == {("CU1", "I1", "2022-02-01"): 15.0, ("CU2", "I2", "2022-03-01"): 11.5}


def test_rejected_reasons(spark, scratch):
    raw = read_sales_csv(spark, _write(scratch, DIRTY_CSV))
    reasons = sorted(r.reason for r in cleaning.rejected_sales_lines(raw).collect())
    assert reasons == ["no_customer", "no_date", "no_item", "no_sales"]
    assert cleaning.clean_sales(raw).count() + len(reasons) == raw.count()


def test_missing_header_is_named(spark, scratch):
    text = DIRTY_CSV.replace("ITEM_CODE", "ItemCode", 1)
    with pytest.raises(MissingColumnsError) as err:
        read_sales_csv(spark, _write(scratch, text))
    assert "Item Code" in str(err.value)


def test_date_and_number_rules(spark):
    # Made-up typed values covering each accepted layout and common junk.
    dates = [" 01-02-2022 ", "1-2-2022", "01/02/2022", "2022-2-1", "30-02-2023", "00-01-2023",
             "01-13-2023", "15.07.2024", "July 5 2023", "TBD", "NA", None, "1-2/2022"]
    df = spark.createDataFrame([(d,) for d in dates], "sale_date string")
    got = [r[0] for r in df.select(parse_dayfirst_date("sale_date")).collect()]
    assert [str(g) if g else None for g in got] == (
        ["2022-02-01"] * 4 + [None] * 9)
    qty = [" 10 ", "-3", "7.0", "+2.5", "12kg", "1,200", "twelve", "NaN", "", ".5", "5.", None]
    q = spark.createDataFrame([(v,) for v in qty], "v string")
    got = [r[0] for r in q.select(parse_quantity("v")).collect()]
    assert got == [10.0, -3.0, 7.0, 2.5, None, None, None, None, None, None, None, None]
    st = [r[0] for r in q.select(parse_stales("v")).collect()]
    assert st[4:8] == [0.0, 0.0, 0.0, 0.0]


def test_codes_keep_case_and_spaces(spark):
    # Made-up lines with codes typed in different case and with a trailing space.
    rows = [("1", 1, "01-01-2022", "itm003", None, "CU1", "1", "0"),
            ("1", 2, "01-01-2022", "ITM005 ", "RT1", "CU1", "1", "0"),
            ("1", 3, "01-01-2022", "ITM005", "RT1", "CU1", "1", "0")]
    df = spark.createDataFrame(rows, "batch_id string, line_no int, sale_date string, item_code string, "
                                     "route_code string, customer_code string, sales_qty string, stales_qty string")
    items = sorted(r.item_code for r in cleaning.clean_sales(df).select("item_code").distinct().collect())
    assert items == ["ITM005", "ITM005 ", "itm003"]
    assert cleaning.clean_sales(df).where(F.col("route_code").isNull()).count() == 1
