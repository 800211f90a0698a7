"""Run a query on Spark and its reference SQL on DuckDB over the same Parquet tables; compare."""

import datetime
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
              "erp_px_cat_g1v2", "extract_lines"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if x is not None else (True, "", 0) for x in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
