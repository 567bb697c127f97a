"""Recognise licences by their sentences.

Texts are cut into sentences, and each is normalised to lower-case words and
digits.  A sentence that is known from a licence or its usual notice becomes
that sentence's identifier.  A licence is found where the identifiers of one
of its rules stand in the rule's order.  All steps are built-in column
functions on one row, so nothing is shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Identifier -> wordings of one licence sentence.
SENTENCES: dict[str, list[str]] = {
    "apache2-notice": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\").",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "apache2-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0."],
    "mit-notice": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "mit-keep": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ],
    "gpl3-notice": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "gpl-free": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "gpl2-free": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    ],
    "lgpl3-free": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "lgpl21-free": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    ],
    "agpl3-free": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "epl1-notice": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ],
    "epl2-notice": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at http://www.eclipse.org/legal/epl-2.0.",
    ],
    "gpl-warranty": [
        "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution."
    ],
    "bsd-names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."
    ],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "mpl2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "cc-by-nc4": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "cc-by4": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa4": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright to this work."],
}

# Licence and the sentences that show it, in this order; others may stand between them.
RULES: list[tuple[str, list[str]]] = [
    ("Apache-2.0", ["apache2-notice"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-keep"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0", ["gpl-free", "gpl-warranty"]),
    ("GPL-2.0", ["gpl2-free", "gpl-warranty"]),
    ("LGPL-3.0", ["lgpl3-free", "gpl-warranty"]),
    ("LGPL-2.1", ["lgpl21-free", "gpl-warranty"]),
    ("AGPL-3.0", ["agpl3-free", "gpl-warranty"]),
    ("EPL-1.0", ["epl1-notice"]),
    ("EPL-2.0", ["epl2-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4"]),
    ("CC-BY-4.0", ["cc-by4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa4"]),
    ("CC0-1.0", ["cc0"]),
]

# A machine-readable line names each licence that has a rule, with or without its later versions.
for _licence in dict.fromkeys(name for name, _ in RULES):
    _id = "spdx-" + re.sub("[^a-z0-9]", "", _licence.lower())
    SENTENCES[_id] = [f"SPDX-License-Identifier: {_licence}{later}" for later in ("", "-only", "-or-later")]
    RULES.append((_licence, [_id]))

# Licences whose whole wording is also part of another's: the first is not meant where the second is found.
PART_OF = [("BSD-2-Clause", "BSD-3-Clause")]

# A sentence ends at a mark before white space, but not after the v. of a version; at a colon that ends
# its line; and at a line without letters or digits, as between the paragraphs of a comment.
SENTENCE_END = r"(?<=[.!?])(?<!\\bv\\.)\\s+|(?<=:)[^a-z0-9\\n]*\\n|\\n[^a-z0-9\\n]*(?=\\n)"
LINE_END = r"\\n"
# Both, for a notice that begins a line and has more text behind it.
EITHER_END = r"(?<=[.!?])(?<!\\bv\\.)\\s+|\\n"
READINGS = {"lines": LINE_END, "sentences": SENTENCE_END, "parts": EITHER_END}

OTHER_CHARACTERS = "[^a-z0-9]+"

# The identifiers of the known sentences among the parts of a text, in their order.
KNOWN = """transform(
    filter(transform(split({text}, '{cut}'), s -> array_position({wordings}, trim(regexp_replace(s, '{other}', ' ')))), place -> place > 0),
    place -> {names}[place - 1])"""


def _sql_list(words: list[str]) -> str:
    return f"array({', '.join(repr(w) for w in words)})"


def find_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: dict[str, list[str]] | None = None,
    rules: list[tuple[str, list[str]]] | None = None,
) -> DataFrame:
    """Every row's id with ``licences`` (sorted, comma-joined) and ``sentences`` (identifiers in order).

    Notices often stand on a line of their own without a full stop before
    them, so texts are read three times: by lines, by sentences and by both.  A null or
    empty text has neither.  Rows keep their number: repeated rows and null
    ids come back as they are.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    known = [(re.sub(OTHER_CHARACTERS, " ", w.lower()).strip(), name) for name, wordings in sentences.items() for w in wordings]
    wordings, names = (_sql_list(list(column)) for column in zip(*known, strict=True))
    # A text with a known sentence has that sentence's longest word; others need no closer look.
    marks = sorted({max(w.split(), key=len) for w, _ in known})
    marked = " OR ".join(f"contains(text, '{m}')" for m in marks)
    read = lambda cut: f"if({marked}, {KNOWN.format(text='text', cut=cut, wordings=wordings, other=OTHER_CHARACTERS, names=names)}, array())"
    found = (
        docs.select(F.col(id_col).alias("doc_id"), F.lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
        .selectExpr("doc_id", *[f"{read(cut)} AS {name}" for name, cut in READINGS.items()])
        .selectExpr("doc_id", *[f"concat(' ', array_join({name}, ' '), ' ') AS {name}" for name in READINGS])
    )
    # Identifiers stand between spaces; the rule's follow each other with anything between them.
    form = lambda ids: "%" + "%".join(f" {i}" for i in ids) + " %"
    held = lambda ids: " OR ".join(f"{name} LIKE '{form(ids)}'" for name in READINGS)
    shown = ", ".join(f"if({held(ids)}, '{licence}', NULL)" for licence, ids in rules)
    listed = f"array_distinct(array_compact(array({shown})))"
    for part, whole in PART_OF:
        listed = f"transform(array({listed}), l -> if(array_contains(l, '{whole}'), array_remove(l, '{part}'), l))[0]"
    longest = "CASE greatest(length(lines), length(sentences), length(parts)) WHEN length(lines) THEN lines WHEN length(sentences) THEN sentences ELSE parts END"
    return found.selectExpr(
        "doc_id", f"array_join(array_sort({listed}), ',') AS licences", f"replace(trim({longest}), ' ', ',') AS sentences"
    )
