"""Source system code lists and the labels used in output tables."""

MALE = "Masculino"
FEMALE = "Feminino"
UNKNOWN = "Desconhecido"

# Each source encodes sex differently.
LINK_SEXES = {1: MALE, 2: FEMALE}
MOVEMENT_SEXES = {1: MALE, 3: FEMALE}
CUBE_SEXES = {"4": MALE, "5": FEMALE}

# Values of saldo_movimentacao.
HIRE = 1
SEPARATION = -1

# Inclusive minimum and maximum age of each band.
AGE_BANDS = {
    "<18": (1, 17),
    "18-24": (18, 24),
    "25-29": (25, 29),
    "30-39": (30, 39),
    "40-49": (40, 49),
    "50-59": (50, 59),
    "60+": (60, 120),
}

# Education codes of employment links, from lowest to highest attainment.
LINK_EDUCATION = {
    1: "Analfabeto",
    2: "Fund. incompleto",
    3: "Fund. incompleto",
    4: "Fund. incompleto",
    5: "Fund. completo",
    6: "Médio incompleto",
    7: "Médio completo",
    8: "Superior incompleto",
    9: "Superior completo",
    10: "Pós-graduação",
    11: "Pós-graduação",
}
EDUCATION_LEVELS = tuple(dict.fromkeys(LINK_EDUCATION.values()))

# Education categories of the household survey, which has no postgraduate level.
CUBE_EDUCATION = {
    "18837": "Analfabeto",
    "120712": "Fund. incompleto",
    "120713": "Fund. completo",
    "120714": "Médio incompleto",
    "120715": "Médio completo",
    "99712": "Superior incompleto",
    "99713": "Superior completo",
}

# Economic sectors by industry division (the first two characters of a code, as an integer).
# The first matching range is used, so unassigned divisions fall into a later sector.
SECTOR_DIVISIONS = {
    "Agropecuária": (-9, 3),
    "Ind. extrativa": (4, 9),
    "Ind. transformação": (10, 33),
    "Eletricidade e gás": (35, 35),
    "Água e saneamento": (34, 39),
    "Construção": (40, 43),
    "Comércio": (44, 47),
    "Transporte": (48, 53),
    "Alojamento e alimentação": (54, 56),
    "TIC": (57, 63),
    "Financeiro": (64, 66),
    "Imobiliário": (68, 68),
    "Prof. e técnico": (67, 75),
    "Administrativo": (76, 82),
    "Adm. pública": (84, 84),
    "Educação": (85, 85),
    "Saúde": (83, 88),
    "Artes e cultura": (89, 93),
    "Outros serviços": (94, 96),
    "Serv. domésticos": (97, 97),
    "Outros": (98, 99),
}

# Names of the southern states by their numeric code.
STATE_NAMES = {41: "Paraná", 42: "Santa Catarina", 43: "Rio Grande do Sul"}

# Household survey and census cube ids.
LABOUR_FORCE_CUBE_ID = "4093"
EARNINGS_CUBE_ID = "5436"
EDUCATION_CUBE_ID = "7322"
CENSUS_CUBE_IDS = ("10264", "10266", "10268")
CENSUS_YEAR = 2022

# The census earnings cube and its mean earnings variable.
CENSUS_EARNINGS_CUBE_ID = "10268"
MEAN_EARNINGS_VARIABLE = "8402"

# Variables of the household-survey cubes.
POPULATION_VARIABLE = "140"
USUAL_EARNINGS_VARIABLE = "8101"
EMPLOYED_VARIABLE = "8202"
INFORMAL_VARIABLE = "8204"

# Territorial levels of a cube cell.
COUNTRY_LEVEL = "1"
REGION_LEVEL = "2"
STATE_LEVEL = "3"
MUNICIPALITY_LEVEL = "6"

# The cube classification id for sex, and the selector for its male and female categories.
SEX_CLASSIFICATION = "2"
BOTH_SEXES_SELECTOR = "/c2/4,5"

# Placeholders that cubes use for missing or suppressed values.
MISSING_MARKERS = ("-", "...", "X", "x", "C", "")

# The taxes that make up revenue, in the order of their surrogate keys.
TAXES = (
    "imposto_importacao",
    "ipi_fumo",
    "ipi_bebidas",
    "ipi_automoveis",
    "cide_combustiveis",
    "irpf",
    "irpj_demais_empresas",
    "cofins",
    "pis_pasep",
)

# Month abbreviations and the months of each southern-hemisphere season.
MONTH_LABELS = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)
SEASON_MONTHS = {
    "Verão": (12, 1, 2),
    "Outono": (3, 4, 5),
    "Inverno": (6, 7, 8),
    "Primavera": (9, 10, 11),
}
