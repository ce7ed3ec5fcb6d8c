"""Raw readers, the cleaned-table store and file checksums, on rows the tests write."""

import datetime as dt
import hashlib
import os

import pytest

from orderlens.sources.checksums import file_checksums
from orderlens.sources.cleaned_store import export_csv, reload_cleaned, write_cleaned
from orderlens.sources.raw import read_raw_order_lines
from orderlens.sources.tables import bounded_tasks

# Made-up export text for the test; the quoted field holds an escaped quote and a comma.
CSV_TEXT = '''Line Index,Order ID,Order Date,Status,Fulfilment,Sales Channel ,ship-service-level,Style,SKU,Category,Size,ASIN,Courier Status,Qty,currency,Amount,ship-city,ship-state,ship-postal-code,ship-country,promotion-ids,B2B,Unnamed: 22,Customer ID,Exported At
1,171-000-0000001,1-5-22,Shipped ,Merchant,Online,Standard,ST1,ST1-RED-M,Kurta,M,A1,Dispatched,1,KDR,"1,234.50",Lako,NA,560001.0,KD,"PRM-1,PRM-2",TRUE,,7,2022-05-02 10:00:00
2,171-000-0000002,31-02-22,#N/A,Merchant,Online,Standard,ST2,ST2-BLU-L,"Say ""hi"", now",L,A2,,2.0,KDR,n/a,  Doma ,\tdora ,,KD,,False,False,,2022-05-03 11:30:15
'''


def test_raw_csv_reads_by_declared_schema(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(CSV_TEXT)
    rows = read_raw_order_lines(spark, str(path), fmt="csv").orderBy("line_index").collect()
    first, second = rows
    assert first["sales_channel"] == "Online" and first["status"] == "Shipped " and first["amount"] == "1,234.50"
    assert first["ship_state"] is None and first["promotion_ids"] == "PRM-1,PRM-2" and first["customer_id"] == 7
    assert second["status"] is None and second["amount"] is None and second["category"] == 'Say "hi", now'
    assert second["ship_city"] == "  Doma " and second["customer_id"] is None
    assert second["exported_at"] == dt.datetime(2022, 5, 3, 11, 30, 15)


def test_cleaned_csv_round_trip_keeps_values_and_nulls(spark, tmp_path, odd_dir):
    from orderlens.plans.common import cleaned_lines

    lines = cleaned_lines(spark, odd_dir)
    out = str(tmp_path / "lines")
    write_cleaned(lines, out, fmt="csv")
    back = reload_cleaned(spark, out, fmt="csv")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in lines.schema]
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_parquet_store_is_partitioned_and_replaced_whole(spark, tmp_path, odd_dir):
    from orderlens.plans.common import cleaned_lines

    lines = cleaned_lines(spark, odd_dir)
    out = str(tmp_path / "lines")
    write_cleaned(lines, out)
    write_cleaned(lines, out)
    assert any(name.startswith("year=") for name in os.listdir(out))
    back = reload_cleaned(spark, out)
    assert back.count() == lines.count()
    assert back.exceptAll(lines.select(*back.columns)).count() == 0


def test_export_csv_names_folder_by_date(spark, tmp_path, odd_dir):
    from orderlens.plans.common import cleaned_lines

    folder = export_csv(cleaned_lines(spark, odd_dir).limit(50), str(tmp_path), dt.date(2024, 1, 31))
    assert "2024-01-31" in folder or "20240131" in folder
    assert reload_cleaned(spark, folder, fmt="csv").count() == 50


def test_file_checksums_match_hashlib(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    blobs = {"a.bin": b"", "b.bin": os.urandom(3 << 20), "c.txt": b"hello\n"}
    for name, data in blobs.items():
        (folder / name).write_bytes(data)
    (folder / "_SUCCESS").write_bytes(b"")
    got = {r["file_name"]: (r["size_bytes"], r["md5"]) for r in file_checksums(spark, str(folder)).collect()}
    assert got == {name: (len(data), hashlib.md5(data).hexdigest()) for name, data in blobs.items()}


def test_large_tables_are_grouped_by_more_tasks(spark):
    names = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")
    settings = lambda: [spark.conf.get(name) for name in names]
    before = settings()
    with bounded_tasks(spark, rows=500_000):
        assert settings() == before
    with pytest.raises(ValueError), bounded_tasks(spark, rows=100_000_001):
        assert settings() == ["201", "32000000"]
        raise ValueError
    assert settings() == before
