import pytest

from cartlens.llm import licenses

# Real licence texts with made-up holders, wrapped and marked as in source files.
MIT_FILE = """MIT License

Copyright (c) 2019 Jo Example

""" + """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
BSD_FILE = """Copyright (c) 1998, The Regents of an Example University
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

{third}THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON
ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
THIRD_CLAUSE = """3. Neither the name of the University nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission.

"""
GPL3_SOURCE = """# frob - frobnicates files
# Copyright (C) 2015 Jo Example
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
#
# You should have received a copy of the GNU General Public License
# along with this program.  If not, see <https://www.gnu.org/licenses/>.

import sys

print(len(sys.argv))
"""
APACHE_SOURCE = """/*
 * Copyright 2020 Example Authors
 *
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 *
 * Unless required by applicable law or agreed to in writing, software
 * distributed under the License is distributed on an "AS IS" BASIS,
 * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
 * See the License for the specific language governing permissions and
 * limitations under the License.
 */

class Frob {}
"""
GPL3_OPENING = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

                            Preamble

  The GNU General Public License is a free, copyleft license for
software and other kinds of works.
"""


@pytest.fixture(scope="module")
def found(spark):
    rows = {
        "mit/LICENSE": MIT_FILE, "mit/src/a.py": "x = 1", "bsd3/COPYING": BSD_FILE.format(third=THIRD_CLAUSE),
        "bsd2/COPYING": BSD_FILE.format(third=""), "gpl/frob.py": GPL3_SOURCE, "gpl/COPYING": GPL3_OPENING, "gpl/README": "none",
        "apache/Frob.java": APACHE_SOURCE, "apache/dos.java": APACHE_SOURCE.replace("\n", "\r\n"),
        "marks/a.c": "// SPDX-License-Identifier: Apache-2.0\nint x;", "marks/b.c": "/* SPDX-License-Identifier: GPL-2.0-or-later */",
        "marks/c.c": "# SPDX-License-Identifier: (MIT OR Apache-2.0)",
        "prose/a.txt": "The driver lost a licence.\n\nNobody gave permission to redistribute the cake, and no copyright was claimed.",
        "prose/long.txt": "nothing here " * 200_000 + "\nReleased under the MIT License.\n" + "more of it " * 10,
    }
    files = spark.createDataFrame(list(rows.items()), "path string, text string")
    return {r["path"]: (r["license"], r["inherited_from"]) for r in licenses.scan_licenses(files).collect()}


@pytest.mark.parametrize("path, license, folder", [
    ("mit/LICENSE", "MIT", None), ("mit/src/a.py", "MIT", "mit"), ("bsd3/COPYING", "BSD-3-Clause", None),
    ("bsd2/COPYING", "BSD-2-Clause", None), ("gpl/frob.py", "GPL-3.0", None), ("gpl/COPYING", "GPL-3.0", None),
    ("gpl/README", "GPL-3.0", "gpl"), ("apache/Frob.java", "Apache-2.0", None), ("apache/dos.java", "Apache-2.0", None),
    ("marks/a.c", "Apache-2.0", None), ("marks/b.c", "GPL-2.0", None), ("marks/c.c", "MIT", None),
    ("prose/a.txt", None, None), ("prose/long.txt", "MIT", None),
])
def test_real_licences_are_known(found, path, license, folder):
    assert found[path] == (license, folder)


def test_empty_table_and_extra_columns(spark):
    files = spark.createDataFrame([("a/LICENSE", MIT_FILE, "x", 1.0), ("a/LICENSE", MIT_FILE, "x", 1.0)], "path string, text string, license string, row double")
    assert licenses.scan_licenses(files.limit(0)).count() == 0
    assert [r["license"] for r in licenses.scan_licenses(files).collect()] == ["MIT", "MIT"]
