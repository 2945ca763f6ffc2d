"""Small landed tables built by the tests themselves.

The lines are invented for the tests (no real loans): they follow the four
feed layouts and carry the odd cases the jobs must handle.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

LINE_SCHEMA = pa.schema([("file_name", pa.string()), ("landed_at", pa.timestamp("us", tz="UTC")), ("line", pa.string())])
ARCHIVE_SCHEMA = pa.schema([("path", pa.string()), ("modification_time", pa.timestamp("us", tz="UTC")),
                            ("length", pa.int64()), ("content", pa.binary())])

UTC = dt.timezone.utc

FREDDIE_ORIGINATION_LINES = [
    "700|200503|N|203502||25|||85|35|200000|80|5.5|R||FRM|NY||01000|F1|P|360||WELLSFARGOBANK,NA||",
    "|200512|N|203511||25|||85|35|200000|80|6.0|T||FRM|NY||01000|F2|P|360||FLOWERGALLERY LLC||",
    "640|200601|N|203512||25|||85|35|200000|80||9||FRM|NY||01000|F3|P|360||OTHER||",
    "780|200513|N|||25|||85|35|200000|80|7.0|X||FRM|NY||01000|F4|P|360||FARGO STATE BANK||",
]
FANNIE_ORIGINATION_LINES = [
    "N1|B|WELLS FARGO BANK, N.A.|5.0|200000|360||03/2005|80|85||35|720|N|P||||NY|01000|25|FRM|||",
    "N2|C|OTHER|6.25|200000|360||01/2006|80|85||35|760|N|P||||NY|01000|25|FRM|||",
    'N3|T|"ACME|n/a|200000|360||02/2007|80|85||35||N|P||||NY|01000|25|FRM|||',
]
FREDDIE_PERFORMANCE_LINES = [
    "F1|200512|198000.50|0|10|350|||||5.5|0||||||||||||||",
    "F1|200601|0|X|11|349|||01|200601|5.5|0|||n/a|||||||||||",
]
FANNIE_PERFORMANCE_LINES = [
    "N1|12/2005||5.0|197500.25|10|350||02/2035||0||||||||||||||||500||||",
    "N1|01/2006||5.0||11|409||02/2040||1||09|01/2006|||||||||150000||||500||||",
]

FILES = {
    "freddie_orig_lines": "historical_data1_Q12005.txt",
    "fannie_acq_lines": "Acquisition_2005Q1.txt",
    "freddie_perf_lines": "historical_data1_time_Q12005.txt",
    "fannie_perf_lines": "Performance_2005Q1.txt",
}

MSA_COLUMNS = ["cbsa_code", "msad_code", "csa_code", "cbsa_name", "msa_type", "msad_name", "state",
               "state_fips", "county_fips", "county_type", "state_abbreviation"]


def golden_lines() -> dict[str, list[str]]:
    return {
        "freddie_orig_lines": list(FREDDIE_ORIGINATION_LINES),
        "fannie_acq_lines": list(FANNIE_ORIGINATION_LINES),
        "freddie_perf_lines": list(FREDDIE_PERFORMANCE_LINES),
        "fannie_perf_lines": list(FANNIE_PERFORMANCE_LINES),
    }


def zip_bytes(members: dict[str, list[str]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, lines in members.items():
            zf.writestr(name, "".join(line + "\n" for line in lines))
    return buf.getvalue()


def write_tables(folder: str, lines: dict[str, list[str]], files: dict[str, str] | None = None,
                 archives: list[tuple[str, bytes]] | None = None, msa_rows: list[list] | None = None) -> str:
    """Write the landed tables of a data folder as Parquet and return the folder."""
    root = Path(folder)
    root.mkdir(parents=True, exist_ok=True)
    landed = dt.datetime(2006, 3, 1, 12, 0, tzinfo=UTC)
    names = {**FILES, **(files or {})}
    for table in FILES:
        rows = lines.get(table, [])
        pq.write_table(pa.table({"file_name": [names[table]] * len(rows), "landed_at": [landed] * len(rows),
                                 "line": rows}, schema=LINE_SCHEMA), root / f"{table}.parquet")
    arch = archives or []
    pq.write_table(pa.table({"path": [p for p, _ in arch], "modification_time": [landed] * len(arch),
                             "length": [len(b) for _, b in arch], "content": [b for _, b in arch]},
                            schema=ARCHIVE_SCHEMA), root / "release_archives.parquet")
    msa = msa_rows or [["01000", None, None, "Testville, NY", "Metropolitan Statistical Area", None,
                        "State 01", "01", "001", "Central", "NY"]]
    pd.DataFrame(msa, columns=MSA_COLUMNS).astype("object").to_parquet(root / "msa_county_map.parquet", index=False)
    return str(root)
