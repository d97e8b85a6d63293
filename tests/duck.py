"""DuckDB helpers: run reference SQL over a data folder and compare with a Spark result."""

import duckdb

TABLES = ("verdicts", "zones", "labelled_flows", "flow_messages", "capture_rows", "extended_messages")


def connect(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def compare(data_dir: str, result, sql: str, scratch: str) -> tuple[int, int, int, int]:
    """(spark rows, sql rows, rows only in spark, rows only in sql); doubles rounded to 9 places."""
    path = f"{scratch}/result"
    result.write.mode("errorifexists").parquet(path)
    con = connect(data_dir)
    con.execute(f"CREATE TABLE got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE TABLE want AS {sql}")
    described = con.execute("DESCRIBE got").fetchall()

    def proj(table: str) -> str:
        parts = []
        for name, kind, *_ in described:
            if kind in ("DOUBLE", "FLOAT"):
                parts.append(f"round({table}.{name}, 9) AS {name}")
            elif kind.startswith("TIMESTAMP"):
                parts.append(f"CAST({table}.{name} AS TIMESTAMPTZ) AS {name}")
            else:
                parts.append(f"{table}.{name}")
        return f"SELECT {', '.join(parts)} FROM {table}"

    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    only_got = con.execute(f"SELECT count(*) FROM ({proj('got')} EXCEPT ALL {proj('want')})").fetchone()[0]
    only_want = con.execute(f"SELECT count(*) FROM ({proj('want')} EXCEPT ALL {proj('got')})").fetchone()[0]
    return n_got, n_want, only_got, only_want


def columns_of(data_dir: str, sql: str) -> list[str]:
    return list(connect(data_dir).execute(f"SELECT * FROM ({sql}) LIMIT 0").df().columns)
