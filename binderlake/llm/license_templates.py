"""Text templates for detecting license statements."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license statement template. A match must contain every word in ``essential``.

    A template made of a ``lead`` prefix and a name may be followed by more names, as in "Licensed under A or B".
    """

    license: str
    wording: str
    essential: str = ""
    lead: str = ""


_BY_NAME = "Licensed under"
_BY_TAG = "SPDX-License-Identifier:"

# Common license names, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "MIT-0": ["the MIT-0 License", "the MIT No Attribution License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "EPL-2.0": ["the Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPL v2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPL v3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "CC0-1.0": ["CC0 1.0"],
    "Unlicense": ["the Unlicense"],
}

# GNU license titles. Each license also has an "or later" variant.
_GNU_TITLES = {
    "GPL-2.0": "General Public License Version 2, June 1991",
    "GPL-3.0": "General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.3": "Free Documentation License Version 1.3, 3 November 2008",
}
_OR_LATER_NAMES = {
    f"{gnu}-or-later": [f"{name} or later" for name in _LICENSE_NAMES[gnu]]
    for gnu in _GNU_TITLES
}

# Opening lines of the full license texts.
_TITLES = {gnu: f"GNU {title}" for gnu, title in _GNU_TITLES.items()} | {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
}

# Creative Commons license conditions and their valid combinations.
_CREATIVE_COMMONS_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_COMBINATIONS = (
    "BY",
    "BY-SA",
    "BY-ND",
    "BY-NC",
    "BY-NC-SA",
    "BY-NC-ND",
)
_CREATIVE_COMMONS_NAMES = {
    f"CC-{combination}-{version}": [
        f"CC {combination} {version}",
        f"the Creative Commons {'-'.join(map(_CREATIVE_COMMONS_CONDITIONS.get, combination.split('-')))} {version}",
    ]
    for combination in _CREATIVE_COMMONS_COMBINATIONS
    for version in ("3.0", "4.0")
}

# Standard notices that the licenses provide for inclusion in a licensed work.
_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
    {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your
    option) any later version."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""
_NOTICES = (
    Template(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", "All rights reserved"
    ),
    Template(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
        "modify, distribute, sell",
    ),
    Template(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "modify, distribute, any purpose",
    ),
    Template("BSD-2-Clause", _BSD_GRANT, "permitted"),
    Template(
        "BSD-3-Clause",
        f"""{_BSD_GRANT} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
        "permitted, endorse",
    ),
    Template(
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License.""",
        "Apache 2.0",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla 2.0",
    ),
    Template("GPL-2.0-or-later", _GNU_NOTICE.format("General", "2"), "2 later"),
    Template("GPL-3.0-or-later", _GNU_NOTICE.format("General", "3"), "3 later"),
    Template(
        "LGPL-2.1-or-later",
        _GNU_NOTICE.format("Lesser General", "2.1"),
        "Lesser 2.1 later",
    ),
    Template(
        "LGPL-3.0-or-later", _GNU_NOTICE.format("Lesser General", "3"), "Lesser 3 later"
    ),
    Template(
        "AGPL-3.0-or-later", _GNU_NOTICE.format("Affero General", "3"), "Affero 3 later"
    ),
    Template(
        "CC0-1.0",
        """To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer hereby overtly,
        fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's
        Copyright and Related Rights""",
        "Affirmer waives",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered domain",
    ),
)


def _build_statement_templates(license_id: str, names: list[str]) -> list[Template]:
    spdx_ids = [license_id, *[f"{license_id}-only"] * (license_id in _GNU_TITLES)]
    return [
        *(
            Template(
                license_id, f"{_BY_NAME} {name}", name.removeprefix("the "), _BY_NAME
            )
            for name in names
        ),
        *(
            Template(license_id, f"{_BY_TAG} {spdx_id}", f"SPDX {spdx_id}", _BY_TAG)
            for spdx_id in spdx_ids
        ),
    ]


_ALL_LICENSE_NAMES = _LICENSE_NAMES | _OR_LATER_NAMES | _CREATIVE_COMMONS_NAMES
TEMPLATES = (
    *_NOTICES,
    *(Template(license_id, title, title) for license_id, title in _TITLES.items()),
    *(
        template
        for entry in _ALL_LICENSE_NAMES.items()
        for template in _build_statement_templates(*entry)
    ),
)
