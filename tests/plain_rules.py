"""Plain-Python versions of the loader's text rules, used as brute-force checks.

They process one file at a time with ordinary loops, independently of Spark, so
a test can compare the distributed scan with them row for row.
"""

from __future__ import annotations

import codecs

LOW = "".join(chr(i) for i in range(0x21))


def is_low(ch: str) -> bool:
    return ch <= " "


def tokenize(line: str, delim: str) -> list[str | None]:
    """Split one line by the delimited rules (quote ", escape \\, trimmed, empty is None)."""
    fields: list[str | None] = []
    i, n = 0, len(line)
    while True:
        while i < n and is_low(line[i]) and not line.startswith(delim, i):
            i += 1
        start = i
        if i < n and line[i] == '"':
            i += 1
            buf = []
            value = None
            closed = False
            while i < n:
                c = line[i]
                if c == "\\" and i + 1 < n and line[i + 1] == '"':
                    buf.append('"')
                    i += 2
                    continue
                if c == '"':
                    k = i + 1
                    while k < n and is_low(line[k]) and not line.startswith(delim, k):
                        k += 1
                    if k >= n or line.startswith(delim, k):
                        value = "".join(buf)
                        i = k
                        closed = True
                        break
                    # A quote inside the value: read on as unquoted text to the delimiter.
                    j = line.find(delim, i + 1)
                    j = n if j < 0 else j
                    value = ('"' + "".join(buf) + line[i:j]).rstrip(LOW)
                    i = j
                    closed = True
                    break
                buf.append(c)
                i += 1
            if not closed:
                value = "".join(buf)
            fields.append(value if value != "" else None)
        else:
            j = line.find(delim, i)
            j = n if j < 0 else j
            value = line[start:j].strip(LOW)
            fields.append(value if value != "" else None)
            i = j
        if i >= n:
            return fields
        i += len(delim)
        if i >= n:
            fields.append(None)
            return fields


def header_names(values: list[str | None]) -> list[str]:
    lowered = [v.lower() for v in values if v]
    dup = {v for v in lowered if lowered.count(v) > 1}
    out = []
    for i, v in enumerate(values):
        if not v:
            out.append(f"_c{i}")
        elif v.lower() in dup:
            out.append(f"{v}{i}")
        else:
            out.append(v)
    return out


def decode_lines(lines: list[tuple[int, bytes]], charset: str) -> list[tuple[int, str]]:
    """Decode a file's ``(line_no, raw)`` lines with the declared charset."""
    lines = sorted(lines)
    cs = charset.upper()
    out = []
    order = None
    for idx, (no, raw) in enumerate(lines):
        raw = bytes(raw)
        if cs in ("UTF-16", "UTF-32"):
            width = 2 if cs == "UTF-16" else 4
            if idx == 0:
                boms = {b"\xff\xfe": "le", b"\xfe\xff": "be"} if width == 2 else {
                    b"\xff\xfe\x00\x00": "le", b"\x00\x00\xfe\xff": "be"}
                order = boms.get(raw[:width], "be")
                if raw[:width] in boms:
                    raw = raw[width:]
            codec = f"utf-{16 if width == 2 else 32}-{order}"
        else:
            codec = {"UTF-8": "utf-8", "ISO-8859-1": "latin-1", "US-ASCII": "ascii"}.get(cs, cs.lower())
        text = codecs.decode(raw, codec, errors="replace")
        if text.startswith("\ufeff"):
            text = text[1:]
        if text.endswith("\r"):
            text = text[:-1]
        out.append((no, text))
    return out


def scan_file(lines: list[tuple[int, bytes]], delim: str, has_header: bool, charset: str, skip: int):
    """Records of one file: ``(names, [(line_no, fields)])`` and line roles."""
    decoded = decode_lines(lines, charset)
    roles = {}
    body = decoded
    if skip:
        for no, _ in decoded[:skip]:
            roles[no] = "skipped"
        body = decoded[skip:]
    names = None
    header_text = None
    records = []
    for no, text in body:
        if text.strip(LOW) == "":
            roles[no] = "blank"
            continue
        fields = tokenize(text, delim)
        if names is None:
            if has_header:
                names = header_names(fields)
                header_text = text
                roles[no] = "header"
                continue
            names = [f"_c{i}" for i in range(len(fields))]
        if has_header and skip and text == header_text:
            roles[no] = "header"
            continue
        roles[no] = "record"
        records.append((no, text, fields))
    return names or [], records, roles


def cut_fixed(text: str, layout: list[tuple[str, int]]) -> list[str]:
    out, pos = [], 0
    for _, w in layout:
        out.append(text[pos:pos + w].strip(LOW))
        pos += w
    return out


def a1(cell: str) -> tuple[int, int]:
    letters = "".join(ch for ch in cell if ch.isalpha()).upper()
    digits = "".join(ch for ch in cell if ch.isdigit())
    col = 0
    for ch in letters:
        col = col * 26 + ord(ch) - 64
    return int(digits), col


def region_rows(cells, r0, c0, r1=None, c1=None, has_header=True, header_rows=1, header_first_kept=True):
    """Rows and columns a region read yields from a list of cell dicts."""
    inside = []
    for c in cells:
        r, k = a1(c["cell"])
        if r >= r0 and k >= c0 and (r1 is None or r <= r1) and (c1 is None or k <= c1):
            inside.append((r, k, c))
    if not inside:
        return [], {}
    last = c1 if c1 is not None else max(k for _, k, _ in inside)
    first_row = min(r for r, _, _ in inside)
    header_row = (first_row if header_first_kept else r0) if has_header else None
    header_last = (first_row if header_first_kept else r0 + header_rows - 1) if has_header else None
    by_pos = {}
    for r, k, c in inside:
        by_pos[(r, k)] = c
    names = {}
    for k in range(c0, last + 1):
        pos = k - c0
        h = by_pos.get((header_row, k)) if has_header else None
        text = None if h is None else h
        names[pos] = text
    rows = sorted({r for r, _, _ in inside if header_last is None or r > header_last})
    out = []
    for r in rows:
        for k in range(c0, last + 1):
            out.append((r, k - c0, by_pos.get((r, k))))
    return out, names
