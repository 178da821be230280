"""Characters that are used in place of the ASCII characters they look like."""

# Cyrillic letters, then Greek letters, then single signs.
LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁɡ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧοϲ" "﹫․。∙‐‑‒–−",
                      "ABEKMHOPCTXaeopcyxijsdg" "ABEZHIKMNOPTYXoc" "@...-----"))
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}  # full-width forms
FOLD = str.maketrans(LOOKALIKES)
