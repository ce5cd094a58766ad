"""Default notice templates for the license scan."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice text and the SPDX identifier of the license it declares."""

    license: str
    text: str


# Standard headers, opening sentences and short notices of common licenses.
_LICENSE_TEXTS = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the"
        ' License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,'
        " either express or implied.",
    ),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    "BSD-2-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "BSD-3-Clause": (
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("under CC0 1.0", "CC0 1.0 Universal"),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
}
# GNU license names and versions, and the two notice formats that cite them.
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_GNU_NOTICES = (
    "under the GNU {}, version {}",
    "under the terms of the GNU {} as published by the Free Software Foundation, either version {}",
)
# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, text)
        for spdx_id, texts in _LICENSE_TEXTS.items()
        for text in texts
    ),
    *(
        LicenseTemplate(spdx_id, notice.format(*name_and_version))
        for spdx_id, name_and_version in _GNU_LICENSES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(f"CC-{abbreviation}-4.0", notice)
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
        for notice in (f"CC {abbreviation} 4.0", f"Creative Commons {full_name} 4.0")
    ),
)
