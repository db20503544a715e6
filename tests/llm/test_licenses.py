"""Licence sentences and rules."""

import pytest

from tracelens.llm.licenses import scan_licenses

BSD = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * Redistributions must retain the notice. Neither the name of the owner may be
 * used to endorse or promote products derived from this software without permission.
 * THIS SOFTWARE IS PROVIDED BY THE OWNER "AS IS"."""

CASES = [
    (None, []),
    ("", []),
    ("A driver's license is a document. Software has rights.", []),
    ("Some words\nReleased under the MIT License.", ["MIT"]),
    ("x. Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.\nMore.", ["GPL-3.0-only"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC"]),
    ("Licensed under CC BY 4.0. Also released under the MIT license!", ["CC-BY", "MIT"]),
    (BSD, ["BSD-3-Clause"]),
    (BSD.replace("endorse", "praise"), ["BSD-2-Clause"]),
    ("Either version 3 of the license, or any later version. You can redistribute it and/or modify it under the terms of the GNU General Public License.", []),
    ("You can redistribute it and/or modify it under the terms of the GNU General Public License; either version 3 of the License, or (at your option) any later version.", ["GPL-3.0-or-later"]),
    ("This project is not licensed under the MIT License.", []),
    ("It isn't released under the terms of the GNU GPL, version 3, but licensed under the MIT License.", ["MIT"]),
    ("Not only released under the MIT License.", ["MIT"]),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
    ("My driver's license: lost. The license MIT asked for.", []),
    ("word " * 100_000 + ". Released under the MIT License.", ["MIT"]),
]

FSF = "{0} is free software{1} you can redistribute it and/or modify\n# it under the terms of the GNU {2} as published by\n# the Free Software Foundation{3}\n#\n# It is distributed in the hope that it will be useful."
CC = "This work is licensed under a Creative Commons {} License. To view a copy of this license, visit the site."
# The notices that the licences' publishers ask authors to use, and common short forms.
NOTICES = [
    ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */", "MPL-2.0"),
    ("// subject to the terms of the Mozilla Public License, v.\n// 2.0. If a copy", "MPL-2.0"),
    (FSF.format("This library", ";", "Lesser General Public License", "; either\n# version 2.1 of the License, or (at your option) any later version."), "LGPL"),
    (FSF.format("This program", ":", "Affero General Public License", ", either version 3 of the\n# License, or (at your option) any later version."), "AGPL"),
    (FSF.format("This program", ":", "General Public License", ", either version 3 of the License, or\n# (at your option) any later version."), "GPL-3.0-or-later"),
    (FSF.format("This program", ";", "General Public License", "; either version 2 of the License, or\n# (at your option) any later version."), "GPL-2.0-or-later"),
    (FSF.format("This program", ":", "General Public License", ", version 3."), "GPL-3.0-only"),
    (FSF.format("This program", ";", "General Public License", "; version 2."), "GPL-2.0-only"),
    ("Distributed under the terms of the GNU General Public License v2.", "GPL-2.0-only"),
    ("Released under the GNU GPL, version 3 or later.", "GPL-3.0-or-later"),
    ("Available under GPLv3+.", "GPL-3.0-or-later"),
    ('The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use it otherwise.', "Apache-2.0"),
    ("Released under the Apache License 2.0.", "Apache-2.0"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.", "ISC"),
    ("Distributed under the ISC license.", "ISC"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it.\n\nThe above copyright notice and this permission notice shall be included in all copies.", "MIT"),
    ("Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", "BSD"),
    ("Distributed under the terms of the BSD 3-Clause License.", "BSD"),
    (CC.format("Attribution 4.0 International"), "CC-BY"),
    (CC.format("Attribution-ShareAlike 4.0 International"), "CC-BY-SA"),
    (CC.format("Attribution-NoDerivatives 4.0 International"), "CC-BY-ND"),
    (CC.format("Attribution-NonCommercial 4.0 International"), "CC-BY-NC"),
    (CC.format("Attribution-NonCommercial-ShareAlike 4.0 International"), "CC-BY-NC-SA"),
    (CC.format("Attribution-NonCommercial-NoDerivatives 4.0 International"), "CC-BY-NC-ND"),
    (CC.format("Attribution-NonCommercial-NoDerivs 3.0 Unported"), "CC-BY-NC-ND"),
    ("Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply.", "CC-BY-SA"),
    ("Shared and available under CC BY-NC-SA 4.0", "CC-BY-NC-SA"),
    ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "CC0-1.0"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at the site.", "EPL-2.0"),
    ("are made available under the terms of the Eclipse Public License v1.0", "EPL-1.0"),
    ("// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file)", "BSL-1.0"),
    ("This software is provided 'as-is', without any express or implied warranty.\nPermission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it.", "Zlib"),
    ("// SPDX-License-Identifier: MIT\nint main() {}", "MIT"),
    ("/* SPDX-License-Identifier: Apache-2.0 */", "Apache-2.0"),
    ("# SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0-only"),
    ("# SPDX-License-Identifier: GPL-2.0\nobj-y += x.o", "GPL-2.0-only"),
    ("# SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0-or-later"),
    ("# SPDX-License-Identifier: GPL-2.0+", "GPL-2.0-or-later"),
    ("# SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    ("License: MIT", "MIT"),
    ("Name: x\nLicense: BSL-1.0\n", "BSL-1.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
]


def test_official_notices(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(NOTICES)], "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in scan_licenses(df).collect()}
    assert {NOTICES[i][0]: names for i, names in got.items()} == {text: [licence] for text, licence in NOTICES}


def test_rules(spark):
    df = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(CASES)], "doc_id long, text string, licenses string")
    got = {r["doc_id"]: r["licenses"] for r in scan_licenses(df).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(CASES)}
    assert scan_licenses(df.limit(0)).count() == 0


@pytest.mark.parametrize("operator", ["Python", "Arrow", "Pandas"])
def test_plan_has_no_python(spark, operator):
    df = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    assert operator not in scan_licenses(df)._jdf.queryExecution().executedPlan().toString()
