"""Notice templates and keywords for license detection."""

# Every notice below contains at least one of these keywords. Only the text around them is scanned.
CUE_WORDS = frozenset(
    {
        "license",
        "licence",
        "licensed",
        "licenced",
        "permission",
        "redistribution",
        "reserved",
    }
    | {"unencumbered"}
)

# Words that change what a notice grants, in addition to numbers and words in license names.
DECISIVE_WORDS = frozenset(
    {
        "not",
        "no",
        "non",
        "never",
        "neither",
        "nor",
        "without",
        "except",
        "only",
        "prohibited",
    }
    | {
        "lesser",
        "library",
        "affero",
        "commercial",
        "noncommercial",
        "sharealike",
        "noderivatives",
    }
)

_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# (SPDX identifier, text) pairs. The text is either the customary one-line notice or the official
# grant or header published by the license steward.
_LICENSES = (
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD_TWO_CLAUSES),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    (
        "BSD-3-Clause",
        f"{_BSD_TWO_CLAUSES} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    ("ISC", "Released under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    *(
        (spdx_id, f"This work is licensed under the {title}, version {version}.")
        for spdx_id, title, version in _GNU
    ),
    *(
        (
            spdx_id,
            "is free software: you can redistribute it and/or modify it under the terms of the "
            f"{title} as published by the Free Software Foundation, either version {version} of "
            "the License",
        )
        for spdx_id, title, version in _GNU
    ),
    *(
        (f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.")
        for code, _ in _CREATIVE_COMMONS
    ),
    *(
        (
            f"CC-{code}-4.0",
            f"Licensed under a Creative Commons {terms} 4.0 International License.",
        )
        for code, terms in _CREATIVE_COMMONS
    ),
)

# One-line notices trimmed to the words that identify the license, since the prefix varies widely.
# The full sentences above are still needed because longer templates tolerate more edits.
_UNPREFIXED_NOTICES = (
    ("Apache-2.0", "Under the Apache License, Version 2.0."),
    ("Apache-2.0", "Under the Apache 2.0 License."),
    ("BSD-2-Clause", "Under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Under the BSD 3-Clause License."),
    ("MPL-2.0", "Under the Mozilla Public License, v. 2.0."),
    *(
        (spdx_id, f"Under the {title}, version {version}.")
        for spdx_id, title, version in _GNU
    ),
    *(
        (
            f"CC-{code}-4.0",
            f"Under a Creative Commons {terms} 4.0 International License.",
        )
        for code, terms in _CREATIVE_COMMONS
    ),
)

NOTICES = (
    ("All-Rights-Reserved", "All rights reserved."),
    *_LICENSES,
    *_UNPREFIXED_NOTICES,
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in dict(_LICENSES)),
)
