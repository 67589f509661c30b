"""DDL schemas for source files and input tables, limited to the fields that jobs read.

Source schemas keep the original field names. In XML, attributes are prefixed with `_`, and
`_VALUE` holds the text of an element that has attributes.
"""

_TIMESTAMP_STRUCT = "struct<`date-time` timestamp>"
REGISTRY_RECORD_SCHEMA = f"""
    DOI string, type string, title array<string>, abstract string, publisher string,
    `container-title` array<string>, ISSN array<string>, language string,
    issue string, page string, volume string,
    indexed {_TIMESTAMP_STRUCT}, created {_TIMESTAMP_STRUCT}, deposited {_TIMESTAMP_STRUCT},
    author array<struct<
        given string, family string, name string, ORCID string,
        affiliation array<struct<name string, id array<struct<id string, `id-type` string>>>>>>,
    reference array<struct<
        key string, DOI string, `article-title` string, year string, unstructured string>>,
    funder array<struct<DOI string, name string, award array<string>>>
"""

_DATE_PARTS_STRUCT = "struct<Year string, Month string, Day string>"
_ARTICLE_IDS_STRUCT = "struct<ArticleId array<struct<_VALUE string, _IdType string>>>"
BIOMED_RECORD_SCHEMA = f"""
    MedlineCitation struct<
        PMID struct<_Version string, _VALUE bigint>,
        DateCompleted {_DATE_PARTS_STRUCT},
        DateRevised {_DATE_PARTS_STRUCT},
        Article struct<
            ArticleTitle string,
            Abstract struct<AbstractText array<string>>,
            Journal struct<
                ISSN struct<_VALUE string, _IssnType string>,
                Title string,
                JournalIssue struct<Volume string, Issue string, PubDate {_DATE_PARTS_STRUCT}>>,
            AuthorList struct<Author array<struct<
                LastName string, ForeName string, Initials string,
                AffiliationInfo array<struct<Affiliation string>>>>>,
            PublicationTypeList struct<PublicationType array<struct<_VALUE string, _UI string>>>>,
        MedlineJournalInfo struct<ISSNLinking string>,
        MeshHeadingList struct<MeshHeading array<struct<
            DescriptorName struct<_VALUE string, _UI string, _MajorTopicYN string>>>>>,
    PubmedData struct<
        ArticleIdList {_ARTICLE_IDS_STRUCT},
        ReferenceList struct<Reference array<struct<
            Citation string, ArticleIdList {_ARTICLE_IDS_STRUCT}>>>>
"""

REPOSITORY_RECORD_SCHEMA = """
    `ns0:header` struct<
        `ns0:identifier` string, `ns0:datestamp` timestamp, `ns0:setSpec` array<string>>,
    `ns0:metadata` struct<`ns1:dc` struct<
        `dc:title` array<string>, `dc:creator` array<string>, `dc:date` array<string>,
        `dc:type` string, `dc:identifier` array<string>, `dc:language` string,
        `dc:publisher` string, `dc:rights` array<string>>>
"""

DIRECTORY_RECORD_SCHEMA = """
    header struct<identifier string, datestamp string, setSpec array<string>>,
    metadata struct<`oai_dc:dc` struct<
        `dc:title` string, `dc:identifier` array<string>, `dc:date` string,
        `dc:relation` array<string>, `dc:description` string, `dc:creator` array<string>,
        `dc:publisher` string, `dc:type` string, `dc:subject` array<string>,
        `dc:language` array<string>, `dc:source` string>>
"""

HARVEST_RESULT_SCHEMA = """
    doi string, s3_path string, last_harvested timestamp, url string, code int, elapsed float,
    resolved_url string, content_type string, is_soft_block boolean, error string
"""
