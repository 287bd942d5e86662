"""License notices and texts as templates, and phrases that name a license.

In a template, words between ``<<optional>>`` and ``<<end>>`` may be missing, and
``<<any N>>`` stands for up to N words of any kind, such as a name or a year.  All other words
must stand as written; case, punctuation and line breaks do not matter.  License documents that
must not be changed are known by their title and opening.
"""

#: Phrases whose words name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Words that deny a notice when one of them stands among the two words before it.
DENIALS = ("not", "never", "cannot", "longer", "t")

#: Creative Commons licenses by their full names.
CREATIVE_COMMONS = {
    "cc-by": ("Attribution",),
    "cc-by-sa": ("Attribution-ShareAlike",),
    "cc-by-nd": ("Attribution-NoDerivatives", "Attribution-NoDerivs"),
    "cc-by-nc": ("Attribution-NonCommercial",),
    "cc-by-nc-sa": ("Attribution-NonCommercial-ShareAlike",),
    "cc-by-nc-nd": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"),
}
#: Licenses of the GNU family by what stands before "General Public License".
GNU = {"gpl": "", "lgpl": "Lesser", "agpl": "Affero"}

VERSION = " ".join(f"<<optional>>{x}<<end>>" for x in ("1.0", "2.0", "2.5", "3.0", "4.0", "International", "Unported", "License"))

#: Templates of license notices and of the whole terms of licenses, with their labels.
TEMPLATES = (
    *(("mit", f"<<optional>>This <<any 3>> is<<end>> {given} under the <<optional>>terms of the<<end>> MIT License")
      for given in ("licensed", "released", "distributed", "available", "provided")),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        <<optional>>associated<<end>> documentation <<optional>>files<<end>> (the "<<any 3>>"), to deal in the <<any 3>>
        without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the <<any 3>>, and to permit persons to whom the <<any 3>> is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice <<optional>>(including the
        next paragraph)<<end>> shall be included in all copies or substantial portions of the <<any 3>>. THE <<any 3>> IS
        PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <<any 12>> BE LIABLE FOR ANY
        CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE <<any 3>> OR THE USE OR OTHER DEALINGS IN THE <<optional>>Software<<end>>"""),
    ("apache", "<<optional>>This <<any 3>> is<<end>> Licensed under the Apache License<<optional>>, Version 2.0<<end>>"),
    ("apache", """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        <<optional>>http<<end>> <<optional>>https<<end>> <<optional>>www.apache.org/licenses/LICENSE-2.0<<end>> Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License"""),
    *((label, f"""<<optional>>This <<any 3>> is<<end>> {given} under the <<optional>>terms of the<<end>> <<optional>>GNU<<end>>
        {kind} General Public License<<optional>>, version <<any 2>><<end>>""")
      for label, kind in GNU.items() for given in ("licensed", "released", "distributed")),
    *((label, f"""you can redistribute it and/or modify it under the terms of the GNU {kind} General Public License as published by
        the Free Software Foundation<<optional>>, either version <<any 2>> of the License, or (at your option) any later version<<end>>""")
      for label, kind in GNU.items()),
    *((label, f"""GNU {kind} GENERAL PUBLIC LICENSE Version <<any 6>> Copyright (C) <<any 12>> Everyone is permitted to copy and
        distribute verbatim copies of this license document, but changing it is not allowed""") for label, kind in GNU.items()),
    ("apache", """Apache License Version 2.0, January 2004 <<optional>>http<<end>> <<optional>>https<<end>> www.apache.org/licenses/
        TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""),
    ("commons-clause", """The Software is provided to you by the Licensor under the License, as defined below, subject to the following
        condition. Without limiting other conditions in the License, the grant of rights under the License will not include, and the
        License does not grant to you, the right to Sell the Software"""),
    ("commons-clause", "with <<optional>>the<<end>> Commons Clause"),
    ("bsd", "<<optional>>licensed<<end>> <<optional>>released<<end>> under the <<any 3>> BSD License"),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: <<any 1>> Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer. <<any 1>> Redistributions in binary form must reproduce the above
        copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution. <<optional>><<any 1>> All advertising materials mentioning features or use of this
        software must display the following acknowledgement: This product includes software developed by <<any 12>>.<<end>>
        <<optional>><<any 1>> Neither the name of <<any 12>> nor the names of <<any 3>> contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.<<end>> THIS SOFTWARE IS PROVIDED
        BY <<any 12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<any 12>> BE LIABLE FOR ANY
        DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
        SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
        LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
        THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"""),
    ("isc", """Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<any 12>> <<optional>>DISCLAIM<<end>> <<optional>>DISCLAIMS<<end>> ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<any 12>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT,
        OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
        SOFTWARE"""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((label, f"licensed under <<optional>>a<<end>> <<optional>>the<<end>> {name} {VERSION}") for label, names in CREATIVE_COMMONS.items()
      for name in (label.replace("-", " "), *(f"Creative Commons {x}" for x in names))),
)
