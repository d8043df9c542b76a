"""Texts by which works state their licence, by SPDX name.

Three sorts: the sentences and headers that authors put into their works,
short forms such as "licensed under the MIT License", made from the licences'
usual names, and full licence texts, from the files in ``license_texts``.
"""

from __future__ import annotations

import re
from importlib import resources

GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms "
    "of the GNU {} as published by the Free Software Foundation"
)
EITHER = ", either version {} of the License, or (at your option) any later version."
GPL, LGPL, AGPL = (f"{kind}General Public License" for kind in ("", "Lesser ", "Affero "))

# A licence's last notice is one that no other licence has.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at",
        "Licensed under the Apache License, Version 2.0.",
    ],
    # A notice without a version leaves the choice of it.
    "GPL-1.0-or-later": [GNU.format(GPL)],
    "GPL-2.0": [GNU.format(GPL) + EITHER.format("2")],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        GNU.format(GPL) + EITHER.format("3"),
    ],
    "LGPL-2.1": [GNU.format(LGPL) + EITHER.format("2.1")],
    "LGPL-3.0": [GNU.format(LGPL) + EITHER.format("3")],
    "AGPL-3.0": [GNU.format(AGPL) + EITHER.format("3")],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License v1.0 which accompanies this distribution",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0 which is available at",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

# Usual names, as in "under the ...".
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL"],
}
for family, long, short, versions in (
    ("GPL", f"GNU {GPL}", "GPL", ("2", "3")),
    ("LGPL", f"GNU {LGPL}", "LGPL", ("2.1", "3")),
    ("AGPL", f"GNU {AGPL}", "AGPL", ("3",)),
    ("MPL", "Mozilla Public License", "MPL", ("1.1", "2.0")),
    ("EPL", "Eclipse Public License", "EPL", ("1.0", "2.0")),
):
    for version in versions:
        full = version if "." in version else f"{version}.0"
        NAMES[f"{family}-{full}"] = [
            f"{name}{between}{v}"
            for name in (long, short, f"GNU {short}")
            for between in (" ", " v", " v. ", " version ")
            for v in sorted({version, full})
        ] + [f"{short}v{version}"]
for rights, words in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for version in ("3.0", "4.0"):
        NAMES[f"CC-{rights}-{version}"] = [
            f"CC {rights} {version}",
            f"CC-{rights}-{version}",
            f"Creative Commons {words} {version}",
            f"Creative Commons {words} {version} International License",
        ]
OPENINGS = ["", "licensed ", "released ", "distributed ", "available "]


def short_forms() -> dict[str, list[str]]:
    """Each usual name after "under", and SPDX tags.  "Under MIT" alone says
    too little."""
    found = {}
    for license, names in NAMES.items():
        under = [
            f"{opening}under {the}{name}"
            for name in names
            for opening in OPENINGS
            for the in ("", "the ", "a ")
            if opening or len(name.split()) > 1
        ]
        found[license] = [*under, f"SPDX-License-Identifier: {license}"]
    return found


def full_texts() -> dict[str, list[str]]:
    """The licences themselves.  The Affero licence is the GNU one with its own
    name in it, but for a section."""
    folder = resources.files("casaflow.llm").joinpath("license_texts")
    found = {p.name.removesuffix(".txt"): [p.read_text("utf-8")] for p in folder.iterdir()}
    gnu = re.compile(r"GNU\s+General\s+Public", re.IGNORECASE)
    found["AGPL-3.0"] = [gnu.sub("GNU Affero General Public", found["GPL-3.0"][0])]
    return found
