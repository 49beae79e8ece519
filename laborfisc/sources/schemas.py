"""Source schemas. Codes are strings to preserve their leading zeros in every layer."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from laborfisc.codes import TAXES

INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
MONEY = DecimalType(18, 2)


def struct(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The columns extracted from each register into the bronze layer.
LINK_EXTRACT = struct(
    ano=INT,
    sigla_uf=TEXT,
    sexo=INT,
    idade=INT,
    cbo_2002=TEXT,
    cnae_2_subclasse=TEXT,
    valor_remuneracao_media=MONEY,
    grau_instrucao_apos_2005=INT,
)
MOVEMENT_EXTRACT = struct(
    ano=INT,
    mes=INT,
    sigla_uf=TEXT,
    sexo=INT,
    idade=INT,
    grau_instrucao=INT,
    cbo_2002=TEXT,
    cnae_2_subclasse=TEXT,
    tipo_movimentacao=INT,
    saldo_movimentacao=INT,
    salario_mensal=MONEY,
)
EXTRACTS = {"movements": MOVEMENT_EXTRACT, "links": LINK_EXTRACT}

_OTHER_LINK_COLUMNS = struct(
    id_municipio=TEXT,
    faixa_etaria=TEXT,
    vinculo_ativo_3112=TEXT,
    valor_remuneracao_dezembro=MONEY,
    tipo_vinculo=INT,
)
_OTHER_MOVEMENT_COLUMNS = struct(
    id_municipio=TEXT,
    cnae_2_secao=TEXT,
    categoria=INT,
    horas_contratuais=DoubleType(),
    raca_cor=INT,
    origem_informacao=INT,
    indicador_aprendiz=INT,
    indicador_trabalho_parcial=INT,
    indicador_trabalho_intermitente=INT,
    indicador_fora_prazo=INT,
    tipo_empregador=INT,
    tipo_estabelecimento=INT,
    tamanho_estabelecimento_janeiro=INT,
    tipo_deficiencia=INT,
)

SOURCES = {
    "links": StructType([*LINK_EXTRACT, *_OTHER_LINK_COLUMNS]),
    "movements": StructType([*MOVEMENT_EXTRACT, *_OTHER_MOVEMENT_COLUMNS]),
    "bronze_files": struct(file_name=TEXT, body=TEXT),
    "cube_files": struct(file_id=BIGINT, file_name=TEXT, body=TEXT),
    "cube_metadata": struct(tabela_id=TEXT, body=TEXT),
    "cube_requests": struct(
        request_id=BIGINT,
        tabela_id=TEXT,
        nivel=TEXT,
        territorios=TEXT,
        periodos=TEXT,
        classificacoes=TEXT,
    ),
    "revenue_wide": struct(
        ano=INT,
        mes=INT,
        sigla_uf=TEXT,
        id_unidade=BIGINT,
        **dict.fromkeys(TAXES, MONEY),
        imposto_exportacao=MONEY,
    ),
    "state_directory": struct(sigla=TEXT, id_uf=TEXT, nome=TEXT, regiao=TEXT),
    "state_snapshots": struct(
        data_snapshot=DateType(), sigla=TEXT, nome=TEXT, regiao=TEXT
    ),
    "population": struct(ano=INT, sigla_uf=TEXT, populacao=BIGINT),
}
