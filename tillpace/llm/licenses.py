"""License notices in documents, by MinHash over overlapping text windows.

Texts and templates are compared in windows of five-word shingles that begin at
every word. Windows whose MinHash values agree in any band retrieve a template; the
share of the template's shingles that the text around the window holds then decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.llm.text import LOWER, PUNCTUATION, blocks, mix, span_hashes, utf8, within, word_spans

SHINGLE = 5
# Shingles in a window; a template is read with the longest windows that fit into it.
WINDOWS = (1, 4, 16)
# Eight bands of two values: windows that share 80 % of their shingles agree in a band with a chance of 99.97 %.
BANDS, ROWS = 8, 2
_ORDERS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

# How texts say that they are under a license with a short name.
DECLARED = ("available", "covered", "distributed", "licensed", "offered", "provided", "published", "released")


def _short(*names: str) -> list[str]:
    return [f"{word} under {name}" for name in names for word in DECLARED] + [f"terms of {name}" for name in names if name.count(" ") > 1]


def _gnu(kind: str, initials: str, version: str) -> list[str]:
    name = f"GNU {kind}General Public License"
    return [
        f"{name} version {version}", f"{name} v{version}", f"under the GNU {initials} version {version}", f"under the GNU {initials} v{version}",
        f"This work is licensed under the {name}, version {version}.",
        *(
            f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, {which} {version} of the License"
            for thing in ("program", "library") for which in ("either version", "version")
        ),
    ]


def _creative_commons(code: str, name: str, version: str, scope: str) -> list[str]:
    return [
        f"Licensed under CC {code} {version}", f"under CC {code} {version}", f"under a CC {code} {version}", f"under the CC {code} {version}",
        f"Creative Commons {name} {version}", f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
    ]


# Notices by which common licenses are declared, and opening terms of those that are quoted in full.
TEMPLATES = {
    "MIT": [
        *_short("the MIT License", "an MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    **{
        f"Apache-{v}": [f"Licensed under the Apache License, Version {v}", f"under the Apache License, Version {v}", f"under the Apache License {v}", f"under the Apache {v} License"]
        for v in ("1.1", "2.0")
    },
    **{f"GPL-{v}.0": _gnu("", "GPL", v) for v in "123"},
    **{f"LGPL-{v}": _gnu("Lesser ", "LGPL", v.removesuffix(".0")) for v in ("2.1", "3.0")},
    "LGPL-2.0": _gnu("Library ", "LGPL", "2.0") + _gnu("Library ", "LGPL", "2"),
    "AGPL-3.0": _gnu("Affero ", "AGPL", "3"),
    "MPL-1.1": [
        "Mozilla Public License Version 1.1", "Mozilla Public License 1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0", "Mozilla Public License 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
    ],
    **{f"EPL-{v}": [f"Eclipse Public License {v}", f"Eclipse Public License v {v}", f"Eclipse Public License version {v}"] for v in ("1.0", "2.0")},
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        *_short("the BSD License", "a BSD License"),
    ],
    "ISC": [*_short("the ISC License"), "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": [*_short("CC0 1.0"), "Creative Commons Zero 1.0", "CC0 1.0 Universal Public Domain Dedication", "Creative Commons CC0 1.0 Universal"],
    **{
        f"CC-{code}-{version}": _creative_commons(code, name, version, scope)
        for code, name in (
            ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for version, scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International"))
    },
}


def _shingles(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of all texts, and the index of each text's first."""
    starts, ends, first = word_spans(data, at, PUNCTUATION)
    words, places = span_hashes(data, starts, ends), within(first, SHINGLE)
    total = np.zeros(len(places), np.uint64)
    for k in range(SHINGLE):
        total = mix(total + words[places + k])
    return total, np.searchsorted(places, first)


def _bands(shingles: np.ndarray, places: np.ndarray, window: int) -> list[np.ndarray]:
    """For each band, a hash of the MinHash values of the windows at these places."""
    out = []
    for band in range(BANDS if window > 1 else 1):
        key = np.full(len(places), band, np.uint64)
        for order in _ORDERS[band * ROWS : (band + 1) * ROWS]:
            least, reach = mix(shingles * order), 1
            while reach < window:  # the minimum over twice the reach from two overlapping minima
                least = np.append(np.minimum(least[:-reach], least[reach:]), least[-reach:])
                reach *= 2
            key = mix(key + least[places])
        out.append(key)
    return out


@dataclass
class LicenseIndex:
    """Banded windows of license templates."""

    names: list[str]
    texts: list[str]
    min_share: float = 0.8

    def __post_init__(self) -> None:
        data, at = utf8(pa.array(self.texts, pa.string()))
        self.shingles, self.first = _shingles(LOWER[data], at)
        sizes = np.diff(self.first)
        if (sizes < 1).any():
            raise ValueError(f"a template needs {SHINGLE} words or more")
        longest = np.array([max(w for w in WINDOWS if w <= n) for n in sizes])
        self.tables = []
        for window in WINDOWS:
            places = within(self.first, window)
            places = places[longest[np.searchsorted(self.first, places, "right") - 1] == window]
            for band, keys in enumerate(_bands(self.shingles, places, window) if len(places) else []):
                order = np.argsort(keys, kind="stable")
                self.tables.append((window, band, keys[order], places[order]))

    def search(self, data: np.ndarray, at: np.ndarray) -> list[list[tuple[str, int, float]]]:
        """For each text: license, first word and share of the template, the best notice of each license.

        Of notices at the same place only those count whose template matches best.
        """
        shingles, first = _shingles(data, at)
        best: list[dict] = [{} for _ in range(len(at) - 1)]
        notices: list[tuple[float, int, int, int, str]] = []
        hits = []
        for window in {t[0] for t in self.tables}:
            places = within(first, window)
            bands = _bands(shingles, places, window) if len(places) else []
            for _, band, keys, there in (t for t in self.tables if t[0] == window and bands):
                low, high = np.searchsorted(keys, bands[band], "left"), np.searchsorted(keys, bands[band], "right")
                for k in np.flatnonzero(high > low):
                    hits += [(int(places[k]), int(p)) for p in there[low[k] : high[k]]]
        seen = set()
        for here, there in hits:
            text = int(np.searchsorted(first, here, "right")) - 1
            item = int(np.searchsorted(self.first, there, "right")) - 1
            begin = max(here - (there - int(self.first[item])), int(first[text]))
            if (item, begin) in seen:
                continue
            seen.add((item, begin))
            own = self.shingles[self.first[item] : self.first[item + 1]]
            around = shingles[max(begin - len(own) // 4, first[text]) : min(begin + len(own) * 5 // 4 + 1, first[text + 1])]
            share = float(np.isin(own, around).mean())
            if share >= self.min_share:
                notices.append((share, begin, min(begin + len(own), int(first[text + 1])), text, self.names[item]))
        highest = np.zeros(len(shingles) if notices else 0)
        for share, begin, end, _, _ in sorted(notices):
            highest[begin:end] = share
        for share, begin, end, text, name in notices:
            if share >= highest[begin:end].max() and (share, -begin) > best[text].get(name, (0.0, 0)):
                best[text][name] = (share, -begin)
        return [[(name, int(-b - first[t]), share) for name, (share, b) in sorted(x.items())] for t, x in enumerate(best)]


def license_notices(text: Column | str, templates: dict[str, list[str]] | None = None, min_share: float = 0.8) -> Column:
    """Licenses that a whole text declares: name, first word of the notice, share of the template found.

    Case of ASCII letters and punctuation don't count. Null and empty texts give an empty list.
    """
    pairs = [(name, t) for name, texts in (templates or TEMPLATES).items() for t in texts]
    index = LicenseIndex([p[0] for p in pairs], [p[1] for p in pairs], min_share)
    kind = pa.list_(pa.struct([("license", pa.string()), ("start_word", pa.int64()), ("share", pa.float64())]))

    @F.arrow_udf("array<struct<license:string,start_word:long,share:double>>")
    def scan(column: pa.Array) -> pa.Array:
        data, at = utf8(column)
        data = LOWER[data]
        found = [hits for i, j in blocks(at) for hits in index.search(data[at[i] : at[j]], at[i : j + 1] - at[i])]
        return pa.array([[dict(zip(("license", "start_word", "share"), hit)) for hit in hits] for hits in found], kind)

    return scan(text)


def scan_licenses(docs: DataFrame, **settings) -> DataFrame:
    """doc_id, license, start_word and share for every license that a document (doc_id, text) declares."""
    return docs.select("doc_id", F.inline(license_notices("text", **settings)))
