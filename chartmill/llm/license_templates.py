"""Text templates for detecting common licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a licence notice. A text matches only if it contains all `key_phrases` verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that explicitly name a licence, mapped to their labels.
LICENSE_NAME_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Short notices and opening words of widely used public licences.
TEMPLATES = (
    LicenseTemplate("mit", "Released under the MIT License", ("MIT License",)),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT", ("Identifier: MIT",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        ("free of charge", "any person obtaining a copy"),
    ),
    LicenseTemplate(
        "apache", "Licensed under the Apache License, Version 2.0", ("Apache License",)
    ),
    LicenseTemplate(
        "apache", "SPDX-License-Identifier: Apache-2.0", ("Identifier: Apache",)
    ),
    LicenseTemplate(
        "gpl",
        "licensed under the GNU General Public License, version",
        ("GNU General Public License",),
    ),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL", ("Identifier: GPL",)),
    LicenseTemplate(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
        ("GNU General Public License",),
    ),
    LicenseTemplate(
        "lgpl",
        "the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    LicenseTemplate(
        "agpl",
        "the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    LicenseTemplate(
        "mpl", "the terms of the Mozilla Public License", ("Mozilla Public License",)
    ),
    LicenseTemplate(
        "epl", "the terms of the Eclipse Public License", ("Eclipse Public License",)
    ),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD", ("Identifier: BSD",)),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenseTemplate("cc-by", "Licensed under CC BY 4.0", ("CC BY 4.0",)),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution 4.0 International",
        ("Commons Attribution 4.0",),
    ),
    LicenseTemplate("cc-by-sa", "Licensed under CC BY-SA 4.0", ("CC BY-SA",)),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("Attribution-ShareAlike",),
    ),
    LicenseTemplate("cc-by-nc", "Licensed under CC BY-NC 4.0", ("CC BY-NC",)),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ("Attribution-NonCommercial",),
    ),
    LicenseTemplate("proprietary", "All rights reserved", ("All rights reserved",)),
)
