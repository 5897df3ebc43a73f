"""Standard notices of common licences, as their publishers word them.

Phrases in braces tell a licence from others of its family.
"""

from __future__ import annotations

#: Standard notices of common licences, as their publishers word them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so"),
    "BSD conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "licensed under a Creative Commons Attribution 4.0 International License",
}

#: Licences of the GNU family: name, title and version.
GNU = (
    ("GPL-1.0", "GNU General Public License", "1"), ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"), ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"))
for _name, _title, _version in GNU:
    NOTICES[_name] = (
        f"licensed under the {{{_title}}}, {{version {_version}}}",
        f"licensed under the {{{_title}}} {{v{_version}}}",
        f"under the terms of the {{{_title}}} {{version {_version}}}")
    NOTICES[f"{_name} header"] = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {{{_title}}} as "
        f"published by the Free Software Foundation, either {{version {_version} of the License}}, or (at your option) any "
        "later version.")

#: Creative Commons licences: short name and title.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for _name, _title in CREATIVE_COMMONS.items():
    for _version, _port in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        _old = _title if _version == "4.0" else _title.replace("NoDerivatives", "NoDerivs")
        NOTICES[f"CC-{_name}-{_version}"] = (
            f"Licensed under {{CC {_name} {_version}}}",
            f"licensed under a Creative Commons {{{_old} {_version}}} {_port} License",
            f"licensed under the Creative Commons {{{_old} {_version}}} {_port} License")

_COPIES = ("Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not "
           "allowed.")
_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.")

NOTICES |= {
    "MPL-2.0": ("licensed under the Mozilla Public License, {version 2.0}", "licensed under the Mozilla Public License {2.0}",
                "licensed under the Mozilla Public License, {v. 2.0}"),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "MPL-1.1 header": (
        "The contents of this file are subject to the {Mozilla Public License} {Version 1.1} (the \"License\"); you may not use "
        "this file except in compliance with the License. You may obtain a copy of the License at https://www.mozilla.org/MPL/"),
    "EPL-1.0": (
        "made available under the terms of the {Eclipse Public License} {v1.0} which accompanies this distribution",
        "licensed under the {Eclipse Public License}, {version 1.0}", "licensed under the {Eclipse Public License} {v1.0}"),
    "EPL-2.0": (
        "made available under the terms of the {Eclipse Public License} {v. 2.0} which is available at "
        "http://www.eclipse.org/legal/epl-2.0",
        "made available under the terms of the {Eclipse Public License} {2.0} which is available at "
        "https://www.eclipse.org/legal/epl-2.0/",
        "licensed under the {Eclipse Public License}, {version 2.0}", "licensed under the {Eclipse Public License} {v2.0}",
        "licensed under the {Eclipse Public License} {2.0}"),
    "ISC": ("Released under the ISC License", "Licensed under the ISC License"),
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "{provided that the above copyright} notice and this permission notice appear in all copies. " + _WARRANTY),
    "0BSD permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "{granted. THE SOFTWARE IS PROVIDED} \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"),
    "CC0-1.0": (
        "released under {CC0 1.0 Universal}", "licensed under {CC0 1.0 Universal}", "dedicated to the public domain under {CC0 1.0}",
        "has waived all copyright and related or neighboring rights to this work",
        "you can copy, modify, distribute and perform the work, even for commercial purposes, all without asking permission"),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.", "Released under the Unlicense license",
        "Released into the public domain under the Unlicense"),
    "Zlib permission": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for "
        "any purpose, including commercial applications, and to alter it and redistribute it freely"),
    "BSL-1.0": ("Distributed under the {Boost Software License}, {Version 1.0}", "licensed under the {Boost Software License} {1.0}"),
    "GFDL header": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the {GNU Free Documentation "
        "License}, Version 1.3 or any later version published by the Free Software Foundation"),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License", "Distributed under the MIT License"),
    "BSD": tuple(f"{verb} under {{{kind}}} License" for verb in ("Released", "Licensed", "Distributed")
                 for kind in ("the BSD", "a BSD-style", "the BSD 2-Clause", "the BSD 3-Clause")),
}

#: Full texts, known by their titles and first sentences.
NOTICES |= {
    "Apache-2.0 text": (
        "{Apache License Version 2.0}, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, "
        "AND DISTRIBUTION 1. Definitions. \"License\" shall mean the terms and conditions for use, reproduction, and "
        "distribution as defined by Sections 1 through 9 of this document."),
    "GPL-1.0 text": (
        "The license agreements of most software companies try to keep users at the mercy of those companies. By contrast, our "
        "General Public License is intended to guarantee your freedom to share and change free software"),
    "GPL-2.0 text": (
        _COPIES + " Preamble The licenses for most software are designed to take away your freedom to share and change it. By "
        "contrast, {the GNU General Public License} is intended to guarantee your freedom to share and change free software--to "
        "make sure the software is free for all its users."),
    "GPL-3.0 text": (
        "GNU GENERAL PUBLIC LICENSE {Version 3, 29 June 2007} " + _COPIES + " Preamble {The GNU General Public License} is a free, "
        "copyleft license for software and other kinds of works."),
    "LGPL-2.0 text": (
        _COPIES + " [This is the {first released version of the library} GPL. It is numbered 2 because it goes with version 2 of "
        "the ordinary GPL.]"),
    "LGPL-2.1 text": (
        _COPIES + " [This is the {first released version of the Lesser} GPL. It also counts as the successor of the GNU Library "
        "Public License, version 2, hence the version number 2.1.]"),
    "LGPL-3.0 text": (
        "This version of the {GNU Lesser General Public License} incorporates the terms and conditions of version 3 of the GNU "
        "General Public License, supplemented by the additional permissions listed below."),
    "AGPL-3.0 text": (
        _COPIES + " Preamble The {GNU Affero General Public License} is a free, copyleft license for software and other kinds of "
        "works, specifically designed to ensure cooperation with the community in the case of network server software."),
    "MPL-1.1 text": (
        "{Mozilla Public License Version 1.1} 1. Definitions. 1.0.1. \"Commercial Use\" means distribution or otherwise making the "
        "Covered Code available to a third party."),
    "MPL-2.0 text": (
        "{Mozilla Public License Version 2.0} 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that "
        "creates, contributes to the creation of, or owns Covered Software."),
    "EPL-1.0 text": (
        "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF {THIS ECLIPSE PUBLIC LICENSE} (\"AGREEMENT\"). ANY USE, "
        "REPRODUCTION OR DISTRIBUTION OF {THE PROGRAM CONSTITUTES} RECIPIENT'S ACCEPTANCE OF THIS AGREEMENT."),
    "EPL-2.0 text": (
        "{Eclipse Public License - v 2.0} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE "
        "(\"AGREEMENT\"). ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF THIS AGREEMENT."),
    "CC0-1.0 text": (
        "{CC0 1.0 Universal} CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES. DISTRIBUTION OF "
        "THIS DOCUMENT DOES NOT CREATE AN ATTORNEY-CLIENT RELATIONSHIP."),
    "Artistic-1.0 text": (
        "The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright "
        "Holder maintains some semblance of artistic control over the development of the package"),
    "BSL-1.0 text": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, "
        "and transmit the Software"),
    "GFDL text": (
        "The purpose of this License is to make a manual, textbook, or other functional and useful document \"free\" in the sense "
        "of freedom: to assure everyone the effective freedom to copy and redistribute it, with or without modifying it, either "
        "commercially or noncommercially."),
}
