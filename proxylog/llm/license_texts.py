"""Texts and notices of well-known licences, by SPDX identifier.

``FULL_TEXTS`` holds whole licences: short ones stand here, the others in the
folder ``license_files``, one file per identifier.  ``NAMES`` holds what notices call a
licence; a notice is one of ``OPENINGS`` followed by such a name.
"""

from __future__ import annotations

from importlib.resources import files

OPENINGS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "published under",
    "this work is licensed under",
    "this software is licensed under",
    "this program is licensed under",
    "this project is licensed under",
    "this file is licensed under",
    "this document is licensed under",
    "this code is released under",
    "spdx-license-identifier:",
)

NAMES = {
    "MIT": ("the mit license", "mit", "mit license"),
    "Apache-2.0": (
        "the apache license, version 2.0", "apache-2.0", "apache license 2.0", "the apache license 2.0",
        "apache license, version 2.0",
    ),
    "GPL-2.0-only": ("the gnu general public license, version 2", "gpl-2.0-only", "gpl-2.0", "gplv2", "the gplv2"),
    "GPL-3.0-only": ("the gnu general public license, version 3", "gpl-3.0-only", "gpl-3.0", "gplv3", "the gplv3"),
    "AGPL-3.0-only": ("the gnu affero general public license, version 3", "agpl-3.0-only", "agpl-3.0", "agplv3"),
    "LGPL-3.0-only": ("the gnu lesser general public license, version 3", "lgpl-3.0-only", "lgpl-3.0", "lgplv3"),
    "MPL-2.0": ("the mozilla public license, version 2.0", "the mozilla public license 2.0", "mpl-2.0", "mpl 2.0"),
    "BSD-2-Clause": ("the bsd 2-clause license", "the 2-clause bsd license", "bsd-2-clause"),
    "BSD-3-Clause": ("the bsd 3-clause license", "the 3-clause bsd license", "bsd-3-clause"),
    "ISC": ("the isc license", "isc", "isc license"),
    "Unlicense": ("the unlicense", "unlicense"),
    "CC0-1.0": ("cc0 1.0", "cc0-1.0", "cc0"),
    "CC-BY-4.0": ("cc by 4.0", "cc-by-4.0", "a creative commons attribution 4.0 international license"),
    "CC-BY-SA-4.0": (
        "cc by-sa 4.0", "cc-by-sa-4.0", "a creative commons attribution-sharealike 4.0 international license",
    ),
    "CC-BY-NC-4.0": (
        "cc by-nc 4.0", "cc-by-nc-4.0", "a creative commons attribution-noncommercial 4.0 international license",
    ),
    "CC-BY-ND-4.0": (
        "cc by-nd 4.0", "cc-by-nd-4.0", "a creative commons attribution-noderivatives 4.0 international license",
    ),
}

FULL_TEXTS = {
    "MIT": """\
MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "ISC": """\
ISC License

Copyright (c) <year> <copyright holders>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
""",
    "BSD-2-Clause": """\
BSD 2-Clause License

Copyright (c) <year>, <copyright holders>

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
""",
}

FULL_TEXTS |= {
    file.name.removesuffix(".txt"): file.read_text("utf-8")
    for file in files(__package__).joinpath("license_files").iterdir() if file.name.endswith(".txt")
}
