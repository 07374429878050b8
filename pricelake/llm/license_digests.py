"""Precomputed digests of the long published license texts that are detected by default.

The digests are generated by ``licenses.compute_license_digests`` and must be regenerated if the
canonicalization changes. A GNU license text does not state whether later versions apply, so it
maps to the ``-only`` identifier.
"""

LONG_LICENSE_DIGESTS = [
    # Full license texts.
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    (
        "Artistic-1.0-Perl",
        "7436e436f156f31cfeac4a27f5e93b285c1a8b70637df53fe6a86759f42a78fc",
    ),
    ("CC0-1.0", "2fcc0a733ca86eb3d1d620d7edf798a1d8fb5566e70adccc61d5e430c420b60f"),
    (
        "GFDL-1.2-only",
        "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9",
    ),
    (
        "GFDL-1.3-only",
        "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103",
    ),
    (
        "GPL-1.0-only",
        "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926",
    ),
    (
        "GPL-2.0-only",
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
    ),
    (
        "GPL-3.0-only",
        "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
    ),
    (
        "LGPL-2.0-only",
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
    ),
    (
        "LGPL-2.1-only",
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
    ),
    (
        "LGPL-3.0-only",
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    ("MPL-1.1", "b73c5d5a9d3901e2b35f1f580d690f4c65a814695df9d38d30010d1d5c7273a7"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
    # Without the appendix on how to apply the license.
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    (
        "GPL-1.0-only",
        "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911",
    ),
    (
        "GPL-2.0-only",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ),
    (
        "GPL-3.0-only",
        "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
    ),
    (
        "LGPL-2.0-only",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
    ),
    (
        "LGPL-2.1-only",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    # Without the appendix or the "END OF TERMS AND CONDITIONS" line.
    ("Apache-2.0", "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1"),
    (
        "GPL-1.0-only",
        "ac75feb5a9de76b37b1837142552adec4ab94813e23b2356424b64fadd4e548d",
    ),
    (
        "GPL-2.0-only",
        "fb96b86006f6d79efd8f38a911265e2de1ea25b1493cb02fdd9439f51f3c58ce",
    ),
    (
        "GPL-3.0-only",
        "3e53a83c74ab393a8f728c2c198e6894787a308a4bff00e3fb9ab649f4e61b79",
    ),
    (
        "LGPL-2.0-only",
        "feb3c60773e0226adb30cc608bf465e4ac145a5a100bccf45efde6aedd90ea48",
    ),
    (
        "LGPL-2.1-only",
        "0ec5ba3eab68c067edf446da812751954f31ff047b880d2916dc422818f47123",
    ),
]
