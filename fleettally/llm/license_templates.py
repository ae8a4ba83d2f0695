"""Text templates for common public licences and their standard notices, by SPDX identifier."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and
any express or implied warranties, including, but not limited to, the implied warranties of
merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright
holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or
consequential damages."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""


def _build_templates(
    spdx_id: str, name: str, *passages: str
) -> dict[str, tuple[str, ...]]:
    notices = (f"Licensed under the {name}", f"Released under the {name}")
    return {spdx_id: (f"SPDX-License-Identifier: {spdx_id}", name, *notices, *passages)}


def _build_gnu_templates(
    family: str, name: str, version: str, release_date: str
) -> dict[str, tuple[str, ...]]:
    header = f"""This program is free software: you can redistribute it and/or modify it under the
    terms of the {name} as published by the Free Software Foundation, either version {version} of
    the License, or (at your option) any later version."""
    title = f"{name}, version {version}"
    return _build_templates(
        f"{family}-{version}", title, f"{title}, {release_date}", header
    )


def _build_cc_templates(terms: str, name: str) -> dict[str, tuple[str, ...]]:
    notice = f"This work is licensed under a Creative Commons {name} 4.0 International License."
    return _build_templates(f"CC-{terms}-4.0", f"CC {terms} 4.0", notice)


TEMPLATES: dict[str, tuple[str, ...]] = {
    **_build_templates("MIT", "MIT License", _MIT),
    **_build_templates("ISC", "ISC License", _ISC),
    **_build_templates(
        "BSD-2-Clause", "BSD 2-Clause License", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"
    ),
    **_build_templates(
        "BSD-3-Clause",
        "BSD 3-Clause License",
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    **_build_templates(
        "Apache-2.0",
        "Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
        _APACHE_HEADER,
    ),
    **_build_templates("MPL-2.0", "Mozilla Public License Version 2.0", _MPL_HEADER),
    **_build_gnu_templates("GPL", "GNU General Public License", "2.0", "June 1991"),
    **_build_gnu_templates("GPL", "GNU General Public License", "3.0", "29 June 2007"),
    **_build_gnu_templates(
        "LGPL", "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    **_build_gnu_templates(
        "LGPL", "GNU Lesser General Public License", "3.0", "29 June 2007"
    ),
    **_build_gnu_templates(
        "AGPL", "GNU Affero General Public License", "3.0", "19 November 2007"
    ),
    **_build_cc_templates("BY", "Attribution"),
    **_build_cc_templates("BY-SA", "Attribution-ShareAlike"),
    **_build_cc_templates("BY-ND", "Attribution-NoDerivatives"),
    **_build_cc_templates("BY-NC", "Attribution-NonCommercial"),
    **_build_cc_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **_build_cc_templates("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    **_build_templates(
        "CC0-1.0", "CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"
    ),
    **_build_templates(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
}

# A line, paragraph or sentence is matched against the templates only if it contains a keyword.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "redistribut",
    "public domain",
    "cc by",
    "cc0",
)
