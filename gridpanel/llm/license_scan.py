"""Licence notices found by conditional compression.

A block of text that quotes a licence becomes much smaller when a compressor
may refer to that licence's wording.  Each candidate block is compressed once
plainly and once with every template as a raw zstandard dictionary; the
template that saves the largest share names the licence.  The winner counts
only after an exact comparison of wording, which also reports the words that
differ.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from difflib import SequenceMatcher

import zstandard
from pyspark.sql import DataFrame, SparkSession

from gridpanel.llm.common import map_texts, normal_words, read_table

#: What the two- and the three-clause licence have in common.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")

#: Notices as their licences word them.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        BSD_CONDITIONS + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission.",
    ),
    "BSD-2-Clause": (BSD_CONDITIONS,),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version.",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
        "any later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
    ),
} | {
    f"CC-{short}-4.0": (f"Licensed under CC {short} 4.0.",
                        f"This work is licensed under a Creative Commons {long} 4.0 International License.")
    for short, long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
}

#: Words that tell a licence from its sisters, besides version numbers.
DECIDING = re.compile(r"\d{1,2}|nd|nc|sa|noderiv\w*|noncommercial|sharealike|lesser|affero|mit|isc|apache|mozilla")

#: Words of a text; the numbers of listed conditions are no words.
WORDS = re.compile(r"\b(?!\d[.)]\s+(?:redistributions|neither)\b)\w+", re.I)

#: What stands before a notice that says that the licence does not apply.
DENIED = re.compile(r"\b(?:not|never|isn't|no longer)\s+(?:\w+\s+)?$", re.I)

#: Words that every notice above has at least one of; a block is a candidate if it has one.
CUE = re.compile(r"licen[sc]e|permission is hereby|permission to use|redistribution and use|free software", re.I)

FINDINGS = ("doc_id long, start long, end long, license string, saved double, n_missing long, n_added long, "
            "missing string, added string")


@dataclass(frozen=True)
class ScanRules:
    """``least_saved`` is the share of a block's plain compressed size that a dictionary must save.
    ``most_differences`` is the share of a template's words that may be missing or replaced.
    After a place with too many differences, others are tried if it shares ``least_run`` words or more.
    ``margin`` code points around a cue belong to its block, besides the length of the longest template.
    Longer blocks are compared in windows of three times that reach, each overlapping the next by one."""

    least_saved: float = 0.2
    most_differences: float = 0.2
    least_run: int = 3
    margin: int = 40


def candidate_blocks(text: str, reach: int) -> list[tuple[int, int]]:
    """Stretches of ``reach`` code points around cues, over line ends, joined where they overlap."""
    blocks: list[tuple[int, int]] = []
    for cue in CUE.finditer(text):
        start, end = max(cue.start() - reach, 0), min(cue.end() + reach, len(text))
        if blocks and start <= blocks[-1][1]:
            blocks[-1] = blocks[-1][0], end
        else:
            blocks.append((start, end))
    return blocks


def deciding_words(words: list[str]) -> set[str]:
    """The words that must be the same in a notice and its template."""
    return {word for word in words if DECIDING.fullmatch(word)}


class Scanner:
    """Compressors for all templates of one size class, made once in each task."""

    def __init__(self, rules: ScanRules):
        self.rules = rules
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)
        self.templates = []
        for name, wordings in TEMPLATES.items():
            for wording in wordings:
                raw = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                self.templates.append((name, len(self.plain.compress(wording.encode())), normal_words(wording),
                                       zstandard.ZstdCompressor(level=3, dict_data=raw, write_content_size=False)))

    def compare(self, template: list[str], block: list[str]):
        """Template words that the block lacks and words it has in their place, around their longest common run."""
        matcher = SequenceMatcher(None, template, block, autojunk=False)
        longest = matcher.find_longest_match()
        slack = int(self.rules.most_differences * len(template))
        left = max(longest.b - longest.a - slack, 0)
        block = block[left:longest.b - longest.a + len(template) + slack]
        matcher.set_seq2(block)
        same = [m for m in matcher.get_matching_blocks() if m.size]
        # A stray word beside the notice is no part of it if more words lie between than it adds.
        while len(same) > 1 and same[1].b - same[0].b - same[0].size > same[0].size:
            del same[0]
        while len(same) > 1 and same[-1].b - same[-2].b - same[-2].size > same[-1].size:
            del same[-1]
        if not same:
            return template, [], 0, 0
        missing, added, a, b = [], [], 0, same[0].b
        for match in same:
            missing += template[a:match.a]
            added += block[b:match.b]
            a, b = match.a + match.size, match.b + match.size
        return missing + template[a:], added, left + same[0].b, left + b

    def confirmed(self, template: list[str], block: list[str]):
        """The comparison at the first place tried that has few enough differences, or None."""
        most = self.rules.most_differences * len(template)
        parts = [(0, len(block))]
        while parts:
            start, end = parts.pop()
            if end - start < len(template) - most:
                continue
            missing, added, first, last = self.compare(template, block[start:end])
            if len(missing) + len(added) <= most and not deciding_words(missing) and not deciding_words(added):
                return missing, added, start + first, start + last
            if last - first >= self.rules.least_run:
                parts += [(start, start + first), (start + last, end)]
        return None

    def scan(self, text: str, start: int, end: int, reach: int):
        """The findings of one block of any length, in order.

        No notice is longer than ``reach``, so one that begins before the
        overlap of two windows lies wholly in the first; the others are left
        to the second.
        """
        while start < end:
            stop = min(start + 3 * reach, end)
            own = stop if stop == end else stop - reach
            found = sorted(f for f in self.scan_window(text, start, stop) if f[0] < own)
            yield from (f for f in found if not DENIED.search(text[max(f[0] - 40, 0):f[0]]))
            start = max(own, found[-1][1]) if found else own

    def scan_window(self, text: str, start: int, end: int):
        """The confirmed template that saves most bytes, then those of the text on both sides."""
        parts = [(start, end)]
        while parts:
            start, end = parts.pop()
            block = text[start:end]
            if not CUE.search(block):
                continue
            raw, words = block.encode(), list(WORDS.finditer(block))
            plain, lowered = len(self.plain.compress(raw)), [w[0].lower() for w in words]
            for at in range(1, len(lowered)):
                if lowered[at - 1:at + 1] == ["gnu", "library"]:  # the older name of the Lesser licence
                    lowered[at] = "lesser"
            ranked = []
            for name, size, template, compressor in self.templates:
                saved = plain - len(compressor.compress(raw))
                ranked.append((saved, saved / min(plain, size), name, template))
            for _, saved, name, template in sorted(ranked, key=lambda r: (-r[0], r[2], -len(r[3]))):
                found = self.confirmed(template, lowered) if saved >= self.rules.least_saved else None
                if found:
                    missing, added, first, last = found
                    begin, stop = start + words[first].start(), start + words[last - 1].end()
                    yield begin, stop, name, float(saved), len(missing), len(added), " ".join(missing), " ".join(added)
                    parts += [(stop, end), (start, begin)]
                    break


def license_notices(docs: DataFrame, rules: ScanRules = ScanRules()) -> DataFrame:
    """Every confirmed licence notice with its place, the share of bytes saved and the exact wording differences.

    Offsets count code points, the end is exclusive.  Null and empty texts
    have no notice.  Of wordings that save equally much, the alphabetically
    first licence is tried first.  A notice after "not" is left out.  Repeated rows repeat their findings; other
    columns are ignored.
    """

    def make():
        scanner = Scanner(rules)
        reach = max(len(w) for wordings in TEMPLATES.values() for w in wordings) + rules.margin

        def work(doc_id, text):
            for start, end in candidate_blocks(text or "", reach):
                for finding in scanner.scan(text, start, end, reach):
                    yield doc_id, *finding

        return work

    return map_texts(docs, FINDINGS, make)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the texts of ``documents``."""
    return license_notices(read_table(spark, folder, "documents"))
