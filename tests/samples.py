"""Small test datasets that cover edge cases. All users, songs and labels are synthetic."""

import io
import random
import zipfile
from itertools import product
from xml.sax.saxutils import escape

# Covers a song with no year, a song missing from the catalog, an unlabelled song and null fields.
PLAYS = [
    (0, "u3", "s3", 2),
    (1, "u1", "s1", 4),
    (2, "u1", "s2", 1),
    (3, "u1", "s3", 5),
    (4, "u2", "s2", 3),
    (5, "u2", "s4", 6),
    (6, "u2", "s5", 7),
    (7, "u4", "s9", 1),
    (8, "u4", "s6", 2),
    (9, None, "s1", 9),
    (10, "u5", None, 9),
    (11, "u5", "s1", None),
]
# Covers duplicate IDs, shared titles and a null release that is populated in a later duplicate.
SONGS = [
    (0, "s1", "Rain", "R1", "Ana", 2001),
    (1, "s1", "Rain", "R1b", "Ana", 2002),
    (2, "s2", "Sun", "R2", "Bo", 1999),
    (3, "s3", "Fog", "R3", "Cy", 0),
    (4, "s4", "Rain", "", "Di", 2010),
    (5, "s5", "Sun", None, "Ed", 2005),
    (6, "s6", "Snow", "R6", "Flo", 2012),
    (7, "s5", "Sun", "R5", "Ed", 2005),
    (8, None, "Rain", "R8", "Gil", 2000),
]
# Covers a title with two labels, a null mood and a title that differs from the catalog in case.
MOODS = [
    (0, "ML1", "Ana", "Rain", "sad"),
    (1, "ML2", "Bo", "Sun", "happy"),
    (2, "ML3", "Zed", "Sun", "relaxed"),
    (3, "ML4", "Cy", "Fog", "angry"),
    (4, "ML5", "Di", "Rain", None),
    (5, "ML6", "Flo", "snow", "sad"),
]


def make_skewed_ratings(
    seed: int, n_users: int = 40, n_items: int = 24
) -> dict[tuple[str, str], float]:
    """Generate sparse ratings with two popular items, one heavy user, zeros, negatives and ties."""
    rng = random.Random(seed)
    ratings = {}
    for user in range(n_users):
        for item in range(n_items):
            probability = 0.9 if user == 7 else {0: 0.8, 1: 0.4}.get(item, 0.09)
            if rng.random() < probability:
                value = 0.0 if user == 3 else rng.choice([-1, 0, 1, 1, 2, 3, 4.5, 6])
                ratings[f"u{user}", f"i{item}"] = float(value)
    return ratings


def make_workbook(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build an XLSX file whose first sheet is ``sheet2.xml``, alongside a dummy ``sheet1.xml``."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    dummy_data = make_sheet_row(
        16, "Index", "Artist", "Title", "Mood"
    ) + make_sheet_row(17, "x", "x", "x", "x")
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>'
        '<sheet name="Labels" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/>'
        "</Relationships>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    for name, data in (("sheet1", dummy_data), ("sheet2", sheet_data)):
        sheet = f"<worksheet {main_xmlns}><sheetData>{data}</sheetData></worksheet>"
        parts[f"xl/worksheets/{name}.xml"] = sheet
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_sheet_row(row_number: int, *texts: str | None) -> str:
    cells = "".join(
        f'<c r="{column}{row_number}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        for column, text in zip("ABCDEF", texts)
        if text is not None
    )
    return f'<row r="{row_number}">{cells}</row>'


def rated(pairs, rng, prefix="u") -> dict[tuple[str, str], float]:
    values = [-1, 0, 1, 2, 3, 4.5]
    return {
        (f"{prefix}{u}", f"i{i}"): float(rng.choice(values)) for u, i in sorted(pairs)
    }


def make_many_hot_key_ratings(size: int) -> dict[tuple[str, str], float]:
    """Generate ratings where most users rate the top item and one or two of ten other hot items.

    The same skew applies with users and items swapped.
    """
    rng, pairs = random.Random(size), set()
    for node, direction in product(range(11, size), (1, -1)):
        targets = rng.sample(range(1, 11), rng.choice([0, 1, 1, 1, 2, 2, 4]))
        targets += [0] * (rng.random() < 0.8) + [rng.randrange(size)] * (
            rng.random() < 0.5
        )
        pairs |= {(node, target)[::direction] for target in targets}
    return rated(pairs, rng)
