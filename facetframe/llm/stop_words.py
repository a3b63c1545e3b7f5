"""Common stop words for English, French, German and Spanish."""

STOP_WORDS = tuple(dict.fromkeys("""
        the of and to a in is that it for was on with as be by at this are from or have not an
        le la les de des du un une et en est que qui dans pour pas sur par avec au ce il ne
        der die das und den dem zu von mit sich auf für ist im nicht ein eine als auch es
        el los las y del se por con no una su para al lo como más
        """.split()))
