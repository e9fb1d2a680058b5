"""Text templates used for license detection."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text with its label and minimum similarity threshold.

    Matches of ``base`` templates are always retained, even if they overlap a better match.
    """

    label: str
    text: str
    min_similarity: float = 1.0
    base: bool = False


# Phrases that are always reported when their words appear consecutively.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT License", base=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", base=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", base=True),
)

# Common names of public licenses, which must match word for word.
_LICENSE_NAMES = {
    "agpl-3": [
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL-3.0",
    ],
    "all-rights-reserved": ["All rights reserved"],
    "apache-2": ["Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "bsd-2": ["BSD 2-Clause"],
    "bsd-3": ["BSD 3-Clause"],
    "cc-by": ["CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial"],
    "cc-by-nc-nd": ["CC BY-NC-ND"],
    "cc-by-nc-sa": ["CC BY-NC-SA"],
    "cc-by-nd": [
        "CC BY-ND 3.0",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gpl-2": [
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "gpl-3": [
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "lgpl": ["GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": ["SPDX-License-Identifier: MIT"],
    "mpl-2": ["Mozilla Public License Version 2.0", "SPDX-License-Identifier: MPL-2.0"],
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version."
)

# Opening sentences of the standard license notices, fuzzy-matched to tolerate edits.
_NOTICES = {
    "agpl-3": _GNU_NOTICE.format("Affero General", 3),
    "apache-2": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    ),
    "gpl-2": _GNU_NOTICE.format("General", 2),
    "gpl-3": _GNU_NOTICE.format("General", 3),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "lgpl": _GNU_NOTICE.format("Lesser General", 3),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "mpl-2": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    *BASE_PHRASES,
    *(
        LicenseTemplate(label, name)
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(label, notice, min_similarity=0.7)
        for label, notice in _NOTICES.items()
    ),
)
