"""Labelled license phrases and notice templates. Matching ignores case, whitespace and punctuation."""

# Phrases matched as exact word sequences anywhere in a text.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard notices of public licenses, and excerpts from the license texts.
TEMPLATES = {
    "agpl": ("GNU Affero General Public License",),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "under the BSD License",
        "SPDX-License-Identifier: BSD",
    ),
    "cc-by": ("licensed under a Creative Commons Attribution",),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": (
        "CC BY-ND",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NoDerivatives",
    ),
    "cc-by-sa": ("CC BY-SA", "CC BY-NC-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": (
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to",
    ),
    "gpl": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation",
        "SPDX-License-Identifier: GPL",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "lgpl": ("GNU Lesser General Public License", "SPDX-License-Identifier: LGPL"),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "reserved": (
        "No part of this publication may be reproduced, distributed, or transmitted in any form",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
