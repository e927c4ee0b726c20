"""Standard wording of licences: short names, usual notices and full texts.

The names are SPDX-like labels in lower case. Letter case and marks don't matter.
"""

#: Short phrases that name a licence: each place counts.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

MIT_KEY = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
BSD_KEY = "Redistribution and use in source and binary forms, with or without modification, are permitted"
GPL_KEY = "under the terms of the GNU General Public License as published by the Free Software Foundation"
LGPL_KEY = "under the terms of the GNU Lesser General Public License"

MIT_GRANT = f"""
{MIT_KEY} and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so"""
MIT_CONDITIONS = """, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
MIT_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

BSD_CONDITIONS = f"""
{BSD_KEY} provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_ADVERTISING = """
3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by the organization.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_BINARY = "Redistributions in binary form must reproduce the above copyright notice"
BSD_ENDORSE = "endorse or promote products derived from this software"

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for
any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you
use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.
"""

GPL = f"""
This program is free software: you can redistribute it and/or modify it {GPL_KEY}, either version %s of the License, or (at
your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.
"""

#: Notices and full texts as (label, key phrases, text). All key phrases have to be there, in
#: this order. Entries with the same first phrase are versions of one licence: where several
#: match at one place, the one with the most key phrases counts.
NOTICES = [
    ("mit", [MIT_KEY], f"{MIT_KEY} and associated documentation files (the Software), to deal in the Software without restriction"),
    ("mit", [MIT_KEY, "this permission notice shall be included in all copies"], MIT_GRANT + MIT_CONDITIONS + MIT_WARRANTY),
    ("mit-0", [MIT_KEY, "furnished to do so. The software is provided"], MIT_GRANT + "." + MIT_WARRANTY),
    (
        "apache-2",
        ["licensed under the Apache License, Version 2.0"],
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    ),
    ("bsd", [BSD_KEY], f"{BSD_KEY} provided that the following conditions are met"),
    ("bsd-2", [BSD_KEY, BSD_BINARY], BSD_CONDITIONS + BSD_WARRANTY),
    ("bsd-3", [BSD_KEY, BSD_BINARY, BSD_ENDORSE], BSD_CONDITIONS + BSD_NAMES + BSD_WARRANTY),
    (
        "bsd-4",
        [BSD_KEY, BSD_BINARY, "advertising materials mentioning features or use of this software", BSD_ENDORSE],
        BSD_CONDITIONS + BSD_ADVERTISING + BSD_NAMES + BSD_WARRANTY,
    ),
    ("isc", ["distribute this software for any purpose with or without fee is hereby granted"], ISC),
    ("zlib", ["the origin of this software must not be misrepresented"], ZLIB),
    ("gpl-3", ["GNU General Public License, version 3"], "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-2", ["GNU General Public License, version 2"], "This work is licensed under the GNU General Public License, version 2"),
    ("gpl", [GPL_KEY], f"This program is free software; you can redistribute it and/or modify it {GPL_KEY}"),
    ("gpl-2", [GPL_KEY, "either version 2 of the License"], GPL % "2"),
    ("gpl-3", [GPL_KEY, "either version 3 of the License"], GPL % "3"),
    ("lgpl", [LGPL_KEY], f"This library is free software; you can redistribute it and/or modify it {LGPL_KEY}"),
    (
        "mpl-2",
        ["subject to the terms of the Mozilla Public License, v. 2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "cc-by",
        ["Creative Commons Attribution 4.0"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    (
        "cc-by-sa",
        ["Creative Commons Attribution-ShareAlike 4.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    (
        "unlicense",
        ["free and unencumbered software released into the public domain"],
        "This is free and unencumbered software released into the public domain",
    ),
]
