"""Generate a full set of input tables covering edge cases. All data is synthetic and deliberately malformed."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from rillstat.schemas import (
    EXPORT_LAYOUTS,
    EXPORT_LINE_SCHEMA,
    RESULT_FEED_SCHEMA,
    SITE_LIST_SCHEMA,
    TYPED_TABLES,
)
from tests.builders import with_line_numbers, raw_result, raw_site, write_parquet

BLANKS = [None, "", " ", "   "]
TEXTS = [
    *BLANKS,
    "NA",
    " NA",
    "Null",
    "a,b",
    'say "x"',
    '"',
    "a\tb",
    "a\nb",
    "a\r\nb",
    "back\\",
    " pad ",
    "#1",
    "é😀",
]
NUMBERS = [
    *BLANKS,
    "nan",
    "NaN",
    "1na2",
    "inf",
    "1e999",
    "-1e999",
    "1d",
    "0x1p3",
    "1_000",
    "1,200",
    "<0.05",
    "١٢",
    "1\n",
    "\t1",
    " 1.5 ",
    ".5",
    "5.",
    ".",
    "+2",
    "-0",
    "0",
    "-3",
    "2.9E-2",
    "1e",
    "10",
    "72.0",
    "3000000000",
    "-2147483648",
]
DATES = [
    *BLANKS,
    "2020",
    "2020-1-5",
    "01/05/2020",
    "2020-02-30",
    "2020-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    " 2020-07-01 ",
    "2020-07-01T25:00",
    "2020-07-01 x\ny",
    "2020-07-01x",
    "2020-07-01\n",
    "12020-07-01",
]
SITE_IDS = ["hub"] * 8 + [
    "a",
    "A",
    " a",
    "a ",
    "é",
    "e\u0301",
    "\uffff",
    "😀",
    "x,y",
    "w" * 201,
    " ",
    "NA",
    None,
]
UNITS = [
    None,
    "mg/L",
    "ug/l as N",
    "mg/l as NO2",
    "MG/L AS NO3",
    "mg/l aspo4",
    "mg/l as\u00a0N",
    " mg/l  asP ",
]
CONDITIONS = [
    "Not Detected",
    "NOT DETECTED at limit",
    "not  detected",
    "Below Limit",
    "not detected " * 20,
]
LOCATION_TYPES = [
    None,
    "Groundwater",
    "Surface Water",
    "Spring Lake",
    "LA\u212aE",
    "Estuary",
    "Effluent",
]


class _FuzzRandom(Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.25):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def number(self) -> str | None:
        return self.mostly(f"{self.lognormvariate(1, 1.5):.1f}", NUMBERS)

    def day(self) -> str | None:
        return self.mostly(
            f"{self.randint(2022, 2025)}-{self.randint(1, 12):02d}-{self.choice([1, 28]):02d}",
            DATES,
        )


def _random_result(rng: _FuzzRandom, element: str) -> dict:
    return raw_result(
        rng.mostly(f"r{rng.randrange(2500)}", TEXTS, 0.05),
        rng.choice(SITE_IDS),
        rng.day(),
        rng.number(),
        unit=rng.mostly(f"mg/l as {element}", UNITS),
        limit=rng.mostly("0.5", NUMBERS, 0.5),
        condition=rng.mostly(None, CONDITIONS),
        subdivision=rng.choice(LOCATION_TYPES),
        location=rng.mostly(rng.choice(LOCATION_TYPES), TEXTS),
        trip=rng.mostly(f"t{rng.randrange(40)}", BLANKS),
        comment=rng.choice(TEXTS),
        received=datetime(2025, 1, 1)
        + timedelta(days=90 * rng.randint(-16, 2), microseconds=rng.choice([0, 0, 1])),
    )


def _random_site(rng: _FuzzRandom) -> dict:
    codes = [None, "NA", "9", "09", "53", "1234", "-1", " "]
    huc8 = rng.choice([None, "0101", "0101", "101"])
    name = rng.mostly("Mill Creek", [*TEXTS, "n" * 4001], 0.7)
    return raw_site(
        rng.choice(SITE_IDS[7:-5] + BLANKS),
        name,
        rng.number(),
        *rng.choices(codes, k=2),
        huc8,
    )


def _random_staged_value(
    rng: _FuzzRandom, name: str, data_type: str, width: int | None
) -> str | None:
    if name == "site_id":
        return rng.mostly(f"s{rng.randrange(400)}", SITE_IDS)
    if data_type == "string":
        return rng.mostly(
            f"k{rng.randrange(400 if name == 'result_id' else 3)}",
            [*TEXTS, "😀" * width, "w" * width + " "],
        )
    if data_type == "boolean":
        return rng.choice(
            [
                None,
                "1",
                " TRUE ",
                "t",
                "Yes",
                "y",
                "ND",
                "NonDetect",
                "non-detect",
                "0",
                "not detected",
            ]
        )
    return rng.day() if data_type == "date" else rng.number()


def _random_export_line(rng: _FuzzRandom, line_id: int) -> dict:
    layout = rng.choice([*EXPORT_LAYOUTS, "Results_Enriched"])
    sep_name = rng.choice(["comma", "tab", "TAB"])
    file_name = rng.choice(["sound.csv", "", "a/b: c=d%20é.csv", "blank.csv"])
    fields = [
        "x",
        "nitrate",
        "ortho",
        "",
        " y ",
        "NULL",
        '"a,b"',
        '"a\tb"',
        '"a""b"',
        '"q"tail',
        '6" pipe',
        '""',
        "\\",
    ]
    n_fields = len(EXPORT_LAYOUTS.get(layout, "abc"))
    if file_name == "blank.csv" or rng.random() < 0.1:
        fields = ["", " ", '""', '" "', "\u00a0", "\u2003"]
        n_fields = rng.choice([1, 3, n_fields])
    elif file_name == "sound.csv":
        n_fields += rng.choice([0, 1, 3]) if layout == "results_enriched" else 0
    else:
        fields += ['"open', "\r", '"a\nb"', ' "late"', "\u200b"]
        n_fields += rng.choice([0, 0, 0, -1, -8, 1, 2])
    text = ("\t" if sep_name == "tab" else ",").join(
        rng.choices(fields, k=max(n_fields, 1))
    )
    return {
        "line_id": line_id,
        "file_name": file_name,
        "layout": layout,
        "sep_name": sep_name,
        "line_text": text,
    }


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = _FuzzRandom(seed)
    for chemical, element in (("nitrate", "N"), ("ortho", "P")):
        results = [_random_result(rng, element) for _ in range(1500)]
        write_parquet(
            data_dir / f"{chemical}_results.parquet",
            results + results[:100],
            RESULT_FEED_SCHEMA,
        )
        sites = with_line_numbers(_random_site(rng) for _ in range(12))
        write_parquet(
            data_dir / f"{chemical}_sites.parquet", reversed(sites), SITE_LIST_SCHEMA
        )
    for table in TYPED_TABLES:
        rows = [
            {
                c.name: _random_staged_value(rng, c.name, c.data_type, c.width)
                for c in table.columns
            }
            for _ in range(300)
        ]
        write_parquet(
            data_dir / f"stg_{table.name}.parquet",
            [*rows, *rows[:5], {}],
            table.staged_schema,
        )
    write_parquet(
        data_dir / "export_lines.parquet",
        [_random_export_line(rng, 3 * i) for i in range(1500)],
        EXPORT_LINE_SCHEMA,
    )
    return str(data_dir)
