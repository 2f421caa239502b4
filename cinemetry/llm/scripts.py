"""Name lists for each writing system, used to detect person names and to generate surrogates."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """Name data for a cased Unicode script. All lists are lowercase and space-separated.

    Surnames are built from ``stems`` and an ending. A surname with one of the ``female_endings`` gets a female surrogate.
    """

    name: str
    letters: str
    female: str
    male: str
    neutral: str
    stems: str
    endings: str
    female_endings: str = ""


SCRIPTS = (
    Script(
        "Latin",
        letters="abcdefghijklmnopqrstuvwxyz",
        female=(
            "alice anna barbara camille carmen charlotte claire elena elizabeth emily emma hannah helen isabel jane "
            "jennifer jessica julia karen laura linda lisa lucia maria marie mary monika olivia patricia sarah sophie "
            "susan"
        ),
        male=(
            "andrew antonio bob carlos charles daniel david edward george hans henry jacques james javier john jose "
            "joseph juan klaus louis manuel matthew michael miguel paul peter pierre richard robert stefan thomas "
            "william"
        ),
        neutral="alex avery casey dominique jamie jordan kim morgan quinn riley robin sam",
        stems="ash bar bel black brad bright cal dal ed fair gar green hal hart kings lang mar mid nor oak red stan",
        endings="berg bury by den field ford ham ley man mont son ton well wick wood worth",
    ),
    Script(
        "Cyrillic",
        letters="абвгдежзиклмнопрстуфхцчшэюя",
        female="анна вера дарья екатерина елена ирина людмила мария наталья ольга светлана татьяна",
        male="александр алексей андрей борис владимир дмитрий иван игорь михаил николай павел сергей",
        neutral="валя женя саша слава",
        stems="бел бобр бык ветр волк гром дуб жук зуб комар крыл лес мороз орл сокол сом",
        endings="ов ев ин ский",
        female_endings="ова ева ина ская",
    ),
    Script(
        "Greek",
        letters="αβγδεζηθικλμνξοπρστυφχψω",
        female="αγγελική άννα βασιλική δήμητρα ελένη κατερίνα μαρία σοφία",
        male="βασίλης γιάννης γιώργος δημήτρης κώστας μιχάλης νίκος χρήστος",
        neutral="άλεξ κρις",
        stems="αλεξ ανδρ βλαχ γαλαν δημ ζαφειρ καλ λαμπρ μακρ μαυρ παπ πετρ",
        endings="άκης άτος ίδης όπουλος",
        female_endings="άκη άτου ίδου οπούλου",
    ),
)
