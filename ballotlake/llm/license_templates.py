"""Wordings of common licenses by SPDX identifier: short notices and whole texts.

Words in braces name the license; see ``license_scan``.  A wording that leaves
the variant of a license open has a ``LicenseRef-`` name.
"""

from __future__ import annotations

from importlib import resources

OPENINGS = ["Released under the", "Licensed under the", "Licensed under", "Distributed under the",
            "Licensed under the terms of the", "This work is licensed under the"]

NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0"],
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "4-Clause BSD License", "Original BSD License"],
    "LicenseRef-BSD": ["BSD License"],
    "0BSD": ["BSD Zero Clause License"],
    "ISC": ["ISC License"],
    "Unlicense": [],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
}
GNU = {"GPL": ("GNU General Public License", ["1", "2", "3"]),
       "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
       "AGPL": ("GNU Affero General Public License", ["3"])}
CREATIVE_COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}

PARTS = {
    "Apache-2.0": ["Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"],
    "LicenseRef-BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                       "provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the {{{}}} as "
              "published by the Free Software Foundation, either {{version {} of the License}}, or (at your option) any "
              "later version.")


def _whole_texts() -> dict[str, str]:
    folder = resources.files("ballotlake.llm") / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in folder.iterdir() if f.name.endswith(".txt")}
    # Licenses that are another one with a passage more or less.
    mit, bsd, gpl = texts["MIT"], texts["BSD-3-Clause"], texts["GPL-3.0"]
    texts["MIT-0"] = mit[:mit.index(", subject to")] + "." + mit[mit.index("THE SOFTWARE IS") - 1:]
    texts["JSON"] = mit.replace("THE SOFTWARE IS", "{The Software shall be used for Good, not Evil}. THE SOFTWARE IS", 1)
    texts["BSD-4-Clause"] = bsd.replace("3. Neither", (
        "3. {All advertising materials} mentioning features or use of this software must display the following "
        "acknowledgement: This product includes software developed by the organization. 4. Neither"))
    texts["BSD-3-Clause"] = bsd.replace("endorse or promote", "{endorse or promote}")
    texts["AGPL-3.0"] = "{GNU AFFERO GENERAL PUBLIC LICENSE Version 3}" + gpl[gpl.index("TERMS AND CONDITIONS"):]
    texts["GPL-3.0"] = "{GNU GENERAL PUBLIC LICENSE Version 3}" + gpl[gpl.index("Version 3") + 9:]
    return texts


def notices() -> dict[str, list[str]]:
    """Every wording by license, a short notice first and the whole text after it."""
    names = {k: list(v) for k, v in NAMES.items()}
    parts = {k: list(v) for k, v in PARTS.items()}
    for short, (name, versions) in GNU.items():
        names[f"LicenseRef-{short}"] = [name]
        for version in versions:
            key = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            names[key] = [f"{name}, version {version}", f"{name} {version}", f"{short}v{version}", f"{short} {version}"]
            parts[key] = [GNU_NOTICE.format(name, version)]
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        words = "-".join(CREATIVE_COMMONS[k] for k in kind.split("-"))
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{kind}-{version}"] = [f"CC {kind} {version}", f"Creative Commons {words} {version}"]
    found, whole = {}, _whole_texts()
    for key in dict.fromkeys([*names, *whole]):
        called = names.get(key, [])
        if not key.startswith("LicenseRef-"):
            called = [*called, key]
            parts.setdefault(key, []).append(f"{{SPDX-License-Identifier: {key}}}")
        short = [f"{opening} {{{name}}}" for name in called for opening in OPENINGS]
        found[key] = [*short[:1], *([whole[key]] if key in whole else []), *short[1:], *parts.get(key, [])]
    return found
